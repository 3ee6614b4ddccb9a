"""Finding secrets in text, and linking the parts of credentials that lie close together.

Three patterns report on their own: assignments of a secret to a name, access identifiers, and long hexadecimal runs.
Weaker candidates, which alone are mostly noise, are reported only where the parts complete each other within a scope
of characters: unnamed key material near an access identifier, and an endpoint near both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed: pattern, measured group, and its least length.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = {"assign": (ASSIGN, 2, 12), "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]{16,}", 0, 16)}
WEAK_KINDS = {"material": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
              "endpoint": (r"https?://[^\s\"'<>]+", 0, 10)}
SCOPE_CHARS = 400

#: What a secret's name contains, and what stands in for a secret that is taken out.
NAMES = "password", "passwd", "secret", "token", "apikey", "api_key"
REDACTED = "[SECRET]"


def hints(text: Column) -> tuple[Column, Column, Column]:
    """Cheap tests that hold wherever an assignment, an access identifier or a hexadecimal run can be found."""
    lower, named = F.lower(text), F.lit(False)
    for name in NAMES:
        named = named | lower.contains(name)
    return named, text.contains("AKIA"), text.rlike("[0-9a-f]{16}")


def _found(kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern, from left to right: the text before each, the match, and whether it is long enough."""
    text, regex = F.col("text"), F.lit(pattern)
    return F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("hit"),
                     F.regexp_extract_all(text, regex, F.lit(group)).alias("part")),
        lambda m: F.struct(F.lit(kind).alias("kind"), F.length(m["gap"]).alias("gap"), F.length(m["hit"]).alias("size"),
                           (F.length(m["part"]) >= least).alias("long_enough")))


def _spans(texts: DataFrame, kinds: dict, likely: dict[str, Column]) -> DataFrame:
    """A row for each match: key columns, kind, start and end (exclusive) in characters."""
    nothing = F.array().cast("array<struct<kind:string,gap:int,size:int,long_enough:boolean>>")
    arrays = [F.when(likely.get(kind, F.lit(True)), _found(kind, *rest)).otherwise(nothing)
              for kind, rest in kinds.items()]
    order = Window.partitionBy("doc_id", "text_key", "kind").orderBy("place")
    rows = texts.select("doc_id", "text_key", F.posexplode(F.concat(*arrays)).alias("place", "m")) \
        .select("doc_id", "text_key", "place", "m.*").where("size is not null").dropDuplicates(
            ["doc_id", "text_key", "place"])
    end = F.sum(F.col("gap") + F.col("size")).over(order)
    return rows.withColumn("end", end.cast("int")).where("long_enough") \
        .select("doc_id", "text_key", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def _near(spans: DataFrame, parts: DataFrame, scope: int) -> DataFrame:
    """The spans that start within ``scope`` characters of one of the parts in the same text.

    Both sides meet in bins as wide as the scope, and each part also stands in the bins beside its own.
    """
    binned = parts.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.col("start").alias("_start"),
                          F.explode(F.array(*(F.floor(F.col("start") / scope) + shift for shift in (-1, 0, 1))))
                          .alias("_near"))
    close = (F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
             & (F.col("_bin") == F.col("_near")) & (F.abs(F.col("start") - F.col("_start")) <= scope))
    return spans.withColumn("_bin", F.floor(F.col("start") / scope)).join(binned, close, "left_semi").drop("_bin")


def find_secrets(docs: DataFrame, text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """A row for each secret found: doc_id, text_key (a hash of the text), kind, start, end.

    Matches of one kind don't overlap and are taken from the left; those that turn out too short are then dropped.
    Null and empty texts have no secrets. Rows that repeat both id and text are reported once.
    """
    texts = docs.select("doc_id", F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    assigns, access, runs = hints(F.col("text"))
    base = _spans(texts, BASE_KINDS, {"assign": assigns, "access": access, "hex": runs}).checkpoint()
    weak = _spans(texts.where(access), WEAK_KINDS, {}).checkpoint()
    identifiers = base.where("kind = 'access'")
    material = _near(weak.where("kind = 'material'"), identifiers, scope)
    named = base.where("kind = 'assign'").unionByName(material)
    endpoints = _near(_near(weak.where("kind = 'endpoint'"), identifiers, scope), named, scope)
    return base.unionByName(material).unionByName(endpoints)


def secrets_by_document(docs: DataFrame, text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """One row for each row of ``docs``: doc_id, text_key and ``secrets``, an array of (start, rank, kind, end).

    The array is sorted by start and then by the order of the kinds; it is empty where nothing was found.
    """
    kinds = F.array(*(F.lit(k) for k in [*BASE_KINDS, *WEAK_KINDS]))
    found = find_secrets(docs, text_col, scope).groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(
        F.struct("start", F.array_position(kinds, F.col("kind")).alias("rank"), "kind", "end"))).alias("secrets"))
    nothing = F.array().cast(found.schema["secrets"].dataType)
    found = found.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "secrets")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    return docs.select("doc_id", F.xxhash64(text_col).alias("text_key")).join(found, same, "left") \
        .select("doc_id", "text_key", F.coalesce("secrets", nothing).alias("secrets"))


def redact_secrets(docs: DataFrame, text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """Replace every secret in the texts by a mark; all rows and columns stay.

    Secrets that overlap are replaced as one. Only texts that may hold a secret leave their task.
    """
    named, access, runs = hints(F.col(text_col))
    suspect = F.coalesce(named | access | runs, F.lit(False))
    suspects = docs.where(suspect)
    found = secrets_by_document(suspects, text_col, scope).where(F.size("secrets") > 0).dropDuplicates(
        ["doc_id", "text_key"]).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"),
                                       F.col("secrets").alias("_secrets"))
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cut = F.aggregate(
        "_secrets", start,
        lambda done, s: F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            s["start"] >= done["at"], F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                                               F.lit(REDACTED))).otherwise(done["text"]).alias("text")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    same = F.col("_doc").eqNullSafe(docs.doc_id) & (F.col("_key") == F.xxhash64(text_col))
    redacted = suspects.join(found, same, "left").withColumn(
        text_col, F.when(F.col("_secrets").isNull(), text).otherwise(cut)).select(*docs.columns)
    return docs.where(~suspect).unionByName(redacted)

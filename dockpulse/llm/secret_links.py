"""Secrets in texts: strong patterns, and weak parts that belong together.

Some credentials give themselves away: a long value assigned to a password, a
cloud access key, a long run of hex digits.  Others come in parts, none of
which proves anything alone: a user name, a short password, an address.  The
parts are joined by their intervals: a weak part is reported only if a part
that complements it stands within the same scope of a text.

Everything runs as column expressions, one explode of the few texts that hold
parts, and one window over these parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strong patterns: kind, pattern, group that holds the value, least length of the value.
ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2)
STRONG_VALUE_CHARS = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
STRONG_KINDS = ("assign", "access", "hex")

# Weak parts.  A short value in an assignment is one of them, a "secret".
IDENTIFIER = r"""(?i:client_?id|access_?key_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}"""
ENDPOINT = r"""(?i:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb)://[^\s"'<>]+"""
WEAK_VALUE_CHARS = 4
WEAK_KINDS = ("identifier", "secret", "endpoint")
KINDS = STRONG_KINDS + WEAK_KINDS

# How many characters may stand between parts of one credential.
SCOPE_CHARS = 300

_SPANS = "array<struct<start:int,kind:int,end:int,value_chars:int>>"


def _found(pattern: str, kind: str, group: int = 0) -> Column:
    """Spans of all leftmost non-overlapping matches, with the length of the group's text.

    What lies between the matches, and the matches themselves, add up to the places.
    """
    parts = F.arrays_zip(F.split("text", pattern).alias("before"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.length(part["match"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), F.length(part["value"]).alias("value_chars"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(parts, lambda part: part["match"].isNotNull()), start, add, lambda state: state["spans"])
    return F.when(F.col("text").rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def spans_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of strong secrets and of linked weak parts in every text.

    Returns one row per input row: the id column, ``strong`` and ``spans``
    (the weak ones too), both arrays of (start, kind, end, value_chars) in
    order of start and then kind, ``kind`` being a place in ``KINDS``.
    Places count characters; ends are exclusive.  A null text counts as empty;
    other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    pattern, group = ASSIGNMENT
    found = rows.select(
        "id", F.xxhash64("id", "text").alias("row_key"), _found(pattern, "assign", group).alias("assigned"),
        F.concat(_found(ACCESS_KEY, "access"), _found(HEX_RUN, "hex")).alias("plain"),
        F.concat(_found(IDENTIFIER, "identifier"), _found(ENDPOINT, "endpoint")).alias("around"),
    ).select(
        "id", "row_key", "around",
        F.array_sort(F.concat("plain", F.filter("assigned", lambda s: s["value_chars"] >= STRONG_VALUE_CHARS))).alias("strong"),
        F.transform(F.filter("assigned", lambda s: s["value_chars"].between(WEAK_VALUE_CHARS, STRONG_VALUE_CHARS - 1)),
                    lambda s: s.withField("kind", F.lit(KINDS.index("secret")))).alias("short"))
    linked = _linked(found)
    return found.join(linked, "row_key", "left").select(
        F.col("id").alias(id_column), "strong", F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(_SPANS)))).alias("spans"))


def _linked(found: DataFrame) -> DataFrame:
    """The weak parts of each text (by ``row_key``) that a complementary part stands near."""
    kind = {name: F.lit(KINDS.index(name)) for name in KINDS}
    # Equal rows have equal parts, so each text's parts are looked at once.
    parts = (
        found.where(F.size("short") + F.size("around") > 0).dropDuplicates(["row_key"])
        .select("row_key", F.explode(F.concat("short", "around", "strong")).alias("part")).select("row_key", "part", "part.start", "part.end", "part.kind")
    )
    # A complement is near if one that starts no later ends shortly before the part, or one that starts no earlier follows shortly.
    ahead = Window.partitionBy("row_key").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    behind = Window.partitionBy("row_key").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def near(*names: str) -> Column:
        among = reduce(Column.__or__, (F.col("kind") == kind[name] for name in names))
        return ((F.max(F.when(among, F.col("end"))).over(ahead) >= F.col("start") - SCOPE_CHARS)
                | (F.min(F.when(among, F.col("start"))).over(behind) <= F.col("end") + SCOPE_CHARS))

    complete = F.when(F.col("kind") == kind["secret"], near("identifier", "endpoint", "access")).otherwise(near("secret", "assign", "hex"))
    weak = F.col("kind") >= len(STRONG_KINDS)
    return parts.withColumn("complete", complete).where(weak & F.col("complete")).groupBy("row_key").agg(F.collect_list("part").alias("linked"))


def mask_spans(text: str, spans: str, mask: str = "[SECRET]") -> Column:
    """The text with each span of a secret replaced by ``mask``; overlapping spans become one.

    Addresses are no secrets by themselves and stay.
    """
    secret = F.filter(spans, lambda s: s["kind"] != KINDS.index("endpoint"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        piece = F.when(span["start"] >= state["at"], F.array(between, F.lit(mask))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["pieces"], piece).alias("pieces"))

    masked = F.aggregate(secret, start, add, lambda state: F.concat(
        F.array_join(state["pieces"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(secret) > 0, masked).otherwise(F.col(text))

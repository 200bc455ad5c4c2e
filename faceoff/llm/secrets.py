"""Secrets in texts: known credential shapes, and strings of high entropy.

Three shapes are always reported: assignments of a value to a name such as
``password`` or ``api_key``, access key ids, and long runs of lower-case hex.
Further candidates are unbroken strings of base64 or hex characters that hold a digit
or mix small and capital letters.  A window slides over each; the counts of the
character that enters and the one that leaves update the window's Shannon entropy, and
a candidate is reported when its highest window reaches the limit of its character
class: hex, base64, or letters only.  Strings that match the allow
list, or that overlap a known shape, are not added.

Spans are in code points with an exclusive end.  Null and empty texts have none;
repeated rows are scanned alike; other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faceoff.llm.normalise import once

ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""")
ASSIGNED_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
# Strings with a digit, or with a capital after a small letter: words and names in capitals are no candidates.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9]|[A-Z+/_=-]*[a-z][a-z+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# The lowest entropy of a window of 20 characters, in bits, that counts as random.
LIMITS = {"hex": 3.0, "base64": 3.7, "letters": 3.9}
COUNT_BITS, COUNTS_PER_NUMBER = 5, 12  # a window has fewer than 32 characters
# Harmless strings that look random: UUIDs, the documented sample keys, dates and paths of URLs.
ALLOWED = [r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)example", r"\d{4}-\d{2}-\d{2}", r"^/?[a-z0-9-]+(/[a-z0-9_-]+)+/?$"]


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern``: start, end and the matched text, from the lengths of matches and gaps."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    step = F.aggregate(
        F.arrays_zip(found.alias("m"), F.slice(gaps, 1, F.size(found)).alias("g")),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["g"]) + F.length(x["m"])).alias("at"),
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(x["g"])).alias("start"),
                (acc["at"] + F.length(x["g"]) + F.length(x["m"])).alias("end"),
                F.lit(kind).alias("kind"), x["m"].alias("value")))).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), step).otherwise(none)


def _slot(char: Column) -> tuple[Column, Column]:
    """Which of the count numbers holds the count of ``char``, and from which bit on."""
    code = F.ascii(char) - ord("!")
    return F.floor(code / COUNTS_PER_NUMBER).cast("int"), COUNT_BITS * (code % COUNTS_PER_NUMBER)


def _count(counts: Column, char: Column) -> Column:
    number, bit = _slot(char)
    return F.call_function("shiftrightunsigned", F.get(counts, number), bit).bitwiseAND(F.lit((1 << COUNT_BITS) - 1))


def _changed(counts: Column, char: Column, by: int) -> Column:
    number, bit = _slot(char)
    return F.transform(counts, lambda c, n: F.when(n == number, c + F.call_function("shiftleft", F.lit(by).cast("long"), bit)).otherwise(c))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters of ``value``, which is visible ASCII.

    The entropy is log2(w) - S / w, where S sums c * log2(c) over the character counts.
    The counts are carried along, packed into a few numbers: the character that enters
    and the one that leaves change one count each.
    """
    char = lambda at: F.substring(value, at, F.lit(1))

    def leave(acc: Column, i: Column) -> Column:
        n = _count(acc["counts"], char(i - window))
        return F.when(i > window, F.struct(
            (acc["s"] - _weight(n) + _weight(n - 1)).alias("s"), acc["low"].alias("low"),
            _changed(acc["counts"], char(i - window), -1).alias("counts"))).otherwise(acc)

    def enter(acc: Column, i: Column) -> Column:
        n = _count(acc["counts"], char(i))
        s = acc["s"] - _weight(n) + _weight(n + 1)
        return F.struct(s.alias("s"), F.when(i >= window, F.least(acc["low"], s)).otherwise(acc["low"]).alias("low"),
                        _changed(acc["counts"], char(i), 1).alias("counts"))

    start = F.struct(F.lit(0.0).alias("s"), F.lit(float("inf")).alias("low"), F.array(*[F.lit(0).cast("long")] * 8).alias("counts"))
    low = F.aggregate(F.sequence(F.lit(1), F.length(value)), start, lambda acc, i: once(leave(acc, i), lambda left: enter(left, i)), lambda acc: acc["low"])
    return F.log2(F.lit(float(window))) - low / window


def _is_random(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    limit = (F.when(value.rlike("^[0-9a-fA-F]+$"), LIMITS["hex"]).when(value.rlike("[0-9]"), LIMITS["base64"])
             .otherwise(LIMITS["letters"]))
    return ~allowed & (highest_entropy(value) >= limit)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``known`` (spans of known shapes) and ``found`` (those and random strings).

    Spans are structs of start, end, kind (``assign``, ``access``, ``hex`` or ``entropy``) and value, in order of
    start, then kind as listed.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(_spans(text, ASSIGNMENT, "assign"),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED_VALUE, 1)) >= SHORTEST_VALUE)
    order = {"assign": 0, "access": 1, "hex": 2, "entropy": 3}

    def in_order(spans: Column) -> Column:
        rank = lambda kind: F.element_at(F.create_map(*[F.lit(x) for pair in order.items() for x in pair]), kind)
        ranked = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"), s.alias("span")))
        return F.when(F.size(spans) > 1, F.transform(F.array_sort(ranked), lambda s: s["span"])).otherwise(spans)

    shapes = docs.select(F.col(id_col).alias("doc_id"), assigned.alias("assign"),
                         _spans(text, ACCESS_KEY, "access").alias("access"), _spans(text, HEX_RUN, "hex").alias("hex"),
                         _spans(text, CANDIDATE, "entropy").alias("candidates"))
    known = shapes.select("doc_id", in_order(F.concat("assign", "access", "hex")).alias("known"), "candidates")
    apart = F.filter("candidates", lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])) & _is_random(c["value"]))
    return known.select("doc_id", "known", in_order(F.concat("known", apart)).alias("found"))

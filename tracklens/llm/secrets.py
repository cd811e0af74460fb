"""Secrets in text: known credential formats, and strings too random to be words.

Three formats are matched as such: assignments (``password = ...``), access keys
(``AKIA...``) and long hexadecimal strings.  Other long strings are candidates.  A window
slides over each one; the Shannon entropy of its characters is kept up to date from
incremental counts, one character in and one out.  Windows above their character
class's threshold mark a secret, unless an allow-list pattern explains the string.

Everything is built from DataFrame functions.  Positions are characters (code points), ends
exclusive.  Defined results: a null text counts as empty and has no spans; repeated rows
are scanned alike; an empty table gives an empty result; other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.sources.tables import read_table

#: Kind, pattern and whether group 3 is the secret value, in the order that breaks ties.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"(AKIA[A-Z0-9]{16,}())"
HEX = r"([0-9a-f]{24,}())"
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
LEAST_VALUE = 6
#: An assignment holds one of these, in any case; looking for them first is much cheaper than the pattern.
NAMES = ("passw", "secret", "token", "apikey", "api_key")
SPANS = "array<struct<start:int,kind:int,end:int,hit:string>>"

#: Candidates for the entropy scan.
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,}())"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Letters that look like a word: all in capitals, or in lower case with capitals only where "camelCase" words begin.
WORD = r"(?:[A-Z]++(?![a-z])|[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+)"
_WORDS = rf"{WORD}?(?:[/_-]++{WORD})*+[/_-]*+"
#: Strings that are long but explained: no letter, words and numbers joined by separators, a UUID, one run of digits with words.
ALLOWED = (
    r"^[^A-Za-z]*$",
    rf"^{WORD}?(?:[+/_=-]++(?:{WORD}|[0-9]++))*+[+/_=-]*+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    rf"^{_WORDS}[0-9]{{1,6}}+{_WORDS}$",
)


@dataclass(frozen=True)
class EntropyRule:
    """Windows of ``width`` characters whose entropy (bits) reaches the threshold of their class."""

    width: int = 20
    hex_bits: float = 2.9
    mixed_bits: float = 3.7


def _spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Leftmost matches as structs (start, kind, end, hit), in order; ``keep`` may drop some by hit and value.

    The text between the matches is extracted as well; the lengths add up to positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(2)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["hit"].alias("hit")))
        good = part["hit"].isNotNull() if keep is None else part["hit"].isNotNull() & keep(part)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _information(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _random_part(span: Column, rule: EntropyRule) -> Column:
    """First start and last end of the windows over their threshold, as (from, to); to is 0 without one."""
    hit, width = span["hit"], rule.width
    bits = F.when(hit.rlike("^[0-9a-fA-F]+$"), F.lit(rule.hex_bits)).otherwise(F.lit(rule.mixed_bits))

    def slide(state: Column, at: Column) -> Column:
        entering = F.instr(F.lit(ALPHABET), F.substring(hit, at, F.lit(1)))
        leaving = F.when(at > width, F.expr("0") + F.instr(F.lit(ALPHABET), F.substring(hit, at - width, F.lit(1)))).otherwise(F.lit(0))
        counts = state["counts"]
        grown, shrunk = F.get(counts, entering - 1), F.get(counts, leaving - 1)
        moved = F.when(leaving == 0, _information(grown + 1) - _information(grown)).when(
            entering == leaving, F.lit(0.0)).otherwise(
            _information(grown + 1) - _information(grown) + _information(shrunk - 1) - _information(shrunk))
        total = state["total"] + moved
        random = (at >= width) & (F.log2(F.lit(float(width))) - total / width >= bits)
        return F.struct(
            F.transform(counts, lambda c, i: c + (i == entering - 1).cast("int") - (i == leaving - 1).cast("int")).alias("counts"),
            total.alias("total"),
            F.when(random & (state["to"] == 0), at - width).otherwise(state["from"]).alias("from"),
            F.when(random, at).otherwise(state["to"]).alias("to"))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("from"), F.lit(0).alias("to"))
    return F.aggregate(F.sequence(F.lit(1), F.length(hit)), start, slide,
                       lambda s: F.struct(s["from"].alias("from"), s["to"].alias("to")))


def find_secrets(docs: DataFrame, rule: EntropyRule = EntropyRule(), allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: spans (start, kind, end, hit), by start, then kind.

    Kinds: 0 assignment, 1 access key, 2 hexadecimal, 3 random string outside the others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = F.lit(False)
    for name in NAMES:
        named = named | F.lower(text).contains(name)
    assigned = F.when(named, _spans(text, ASSIGN, 0, lambda p: F.length(p["value"]) >= LEAST_VALUE)).otherwise(F.array().cast(SPANS))
    known = docs.withColumn("_known", F.concat(assigned, _spans(text, ACCESS, 1), _spans(text, HEX, 2)))

    def explained(span: Column) -> Column:
        hit = F.lit(False)
        for pattern in allowed:
            hit = hit | span["hit"].rlike(pattern)
        return hit | F.exists("_known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    open_ended = known.withColumn("_open", F.filter(_spans(text, CANDIDATE, 3), lambda s: ~explained(s)))
    scored = F.transform("_open", lambda s: F.struct(s.alias("span"), _random_part(s, rule).alias("part")))
    random = F.transform(F.filter(scored, lambda x: x["part"]["to"] > 0), lambda x: F.struct(
        (x["span"]["start"] + x["part"]["from"]).alias("start"), F.lit(3).alias("kind"),
        (x["span"]["start"] + x["part"]["to"]).alias("end"),
        F.substring(x["span"]["hit"], x["part"]["from"] + 1, x["part"]["to"] - x["part"]["from"]).alias("hit")))
    none = F.array().cast(SPANS)
    return (open_ended.withColumn("secrets", F.array_sort(F.concat("_known", F.when(F.size("_open") > 0, random).otherwise(none))))
            .drop("_known", "_open"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; documents without one are unchanged."""
    def cut(state: Column, span: Column) -> Column:
        # a span that starts inside an earlier one only extends it
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark_new = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), mark_new.alias("out"))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    found = find_secrets(docs.select("text", F.struct(*docs.columns).alias("_row")))
    text = F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, [*KINDS, "random"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of the known formats' spans, and all spans as text."""
    found = find_secrets(read_table(spark, base, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))

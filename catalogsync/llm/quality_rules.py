"""Quality rules kept as a ledger of bits and measurements.

Every rule is evaluated once for each document. The ledger stores the measurements and one bit
for each failed rule, so a policy (which rules count, and how many may fail) is applied, changed
or compared later with bit operations alone, without reading the texts again.

Defined cases: a null or empty text has no words and fails ``few_words``; a null identifier is
kept as it is; repeated rows give repeated ledger rows; other columns of the input are ignored; an
empty table gives an empty ledger. Very long texts are used whole; in one of several million words, two
different windows may count as equal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements; its place in ``RULES`` is its bit."""

    name: str
    fails: str


#: Add new rules at the end: stored ledgers keep their bits.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("duplicate_lines", "10 * n_dup_lines > 6 * n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
    Rule("exclamations", "5 * n_exclamations > n_words"),
    Rule("capitals", "2 * n_capitals > word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the verdict: a document is kept if it fails none of ``required`` and at
    most ``allowed`` of ``counted``."""

    version: str
    required: tuple[str, ...]
    counted: tuple[str, ...] = ()
    allowed: int = 0


POLICIES = {
    "base": Policy("base", ("few_words", "repeated_windows")),
    "v1": Policy("v1", tuple(r.name for r in RULES)),
}


def mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    bit = {r.name: 1 << i for i, r in enumerate(RULES)}
    return sum(bit[n] for n in names)


def _removed(text: Column, characters: str) -> Column:
    """How many code points of ``text`` are among ``characters``."""
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def build_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: bool = False) -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, the bits of failed rules;
    with ``keep`` also ``document``, the row of ``docs``, so that filtering needs no join.

    Repeated windows are found inside the row: each window of three words becomes one number
    holding its hash above its position, the numbers are sorted, and neighbours with equal hashes
    are repeats. That takes n log n steps for n words and moves no text between executors.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = ["document"] * keep
    df = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), *[F.struct("*").alias("document")] * keep)
    df = df.select(
        "doc_id", "text", *kept,
        F.array_remove(F.split("text", WORD_BREAK), "").alias("words"),
        F.filter(F.split("text", "\n", -1), lambda x: F.translate(x, SPACE, "") != "").alias("lines"))
    df = df.select(
        "doc_id", *kept,
        F.size("words").cast("long").alias("n_words"),
        (F.char_length("text") - _removed(F.col("text"), SPACE)).cast("long").alias("word_chars"),
        _removed(F.col("text"), SYMBOLS).alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _removed(F.col("text"), "!").alias("n_exclamations"),
        _removed(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        # Bits that positions in this document need; the hash gets the rest.
        F.length(F.bin(F.size("words"))).alias("bits"),
        F.expr(f"""transform(slice(words, 1, greatest(size(words) - {WINDOW - 1}, 0)),
                   (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))""").alias("windows"))
    df = df.withColumn("places", F.expr(
        "sort_array(transform(windows, (h, i) -> shiftleft(h, bits) | i))"))
    df = df.withColumn("repeats", F.expr("""
        sort_array(transform(
          filter(places, (x, i) -> shiftright(x, bits) = shiftright(get(places, i + 1), bits)
                                or shiftright(x, bits) = shiftright(get(places, i - 1), bits)),
          x -> x & (shiftleft(1L, bits) - 1)))"""))
    df = df.withColumn("n_repeat_words", F.expr(f"""
        aggregate(transform(repeats, (x, i) -> least({WINDOW}L, coalesce(get(repeats, i + 1) - x, {WINDOW}L))),
                  0L, (a, x) -> a + x)"""))
    df = df.drop("bits", "windows", "places", "repeats")
    failures = " | ".join(f"if({r.fails}, {1 << i}L, 0L)" for i, r in enumerate(RULES))
    # Filters on the result stay above this step; pushed below, they would evaluate it all again.
    row = F.explode(F.array(F.struct("*", F.expr(failures).alias("failures")))).alias("row")
    return df.select(row).select("row.*")


def passes(policy: Policy, failures: Column | str = "failures") -> Column:
    """Whether a ledger row's failure bits satisfy ``policy``."""
    bits = F.col(failures) if isinstance(failures, str) else failures
    required = bits.bitwiseAND(F.lit(mask(policy.required)).cast("long")) == 0
    counted = F.bit_count(bits.bitwiseAND(F.lit(mask(policy.counted)).cast("long")))
    return required & (counted <= policy.allowed)


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The ledger with ``kept`` and the policy's version."""
    return ledger.withColumn("kept", passes(policy)).withColumn("policy", F.lit(policy.version))


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule: how many documents fail it, and how many the policy would keep in addition
    without it. Computed from the counts of distinct bit patterns, at most 2 ** rules of them."""
    patterns = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, r in enumerate(RULES)])).alias("r")
    rows = patterns.select("failures", "n", rules).select("failures", "n", "r.rule", "r.bit")
    without = F.col("failures").bitwiseAND(F.bitwise_not(F.col("bit")))
    zero = F.lit(0).cast("long")
    return rows.groupBy("rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(zero)).alias("n_failed"),
        F.sum(F.when(~passes(policy) & passes(policy, without), F.col("n")).otherwise(zero)).alias("n_only_here"))

"""Rule-based text quality as a ledger of failure bits and measurements.

Every rule is evaluated once per text.  The ledger keeps what was measured and
one bit per failed rule.  A policy is a named set of rules: applying it, or
asking what another set of rules would have kept, only reads the ledger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.shingles import text_bytes, word_bounds, word_hashes
from heldout.sources.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "n_capitals", "n_marks")
_SYMBOL, _CAPITAL, _MARK = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[ord("A") : ord("Z") + 1] = True
_MARK[list(b"!?")] = True


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


# Rules by bit; a rule keeps its bit for good, so that old ledgers stay readable.
RULES = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "many_symbols": lambda: _ratio("n_symbols", "n_words") > 0.2,
    "repeated_lines": lambda: _ratio("n_dup_lines", "n_lines") > 0.3,
    "word_length": lambda: ~_ratio("word_chars", "n_words").between(2.5, 12),
    "shouting": lambda: _ratio("n_capitals", "word_chars") > 0.4,
    "exclamations": lambda: _ratio("n_marks", "n_words") > 0.3,
}
POLICIES = {
    "base-1": ("few_words", "repeated_phrases"),
    "web-1": tuple(RULES),
}


def measure(data: np.ndarray) -> tuple[int, ...]:
    """The `MEASURES` of a text in UTF-8."""
    starts, ends = word_bounds(data)
    n = len(starts)
    first_bytes = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=first_bytes[1:])
    letters = int((first_bytes[ends] - first_bytes[starts]).sum())
    repeated = 0
    if n >= 3:
        words = word_hashes(data, fold_case=False)
        windows = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(0x9E3779B97F4A7C15) + words[2:] * np.uint64(0xC2B2AE3D27D4EB4F)
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        covered = np.zeros(n + 1, np.int64)
        again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
        np.add.at(covered, again, 1)
        np.add.at(covered, np.minimum(again + 3, n), -1)
        repeated = int(np.count_nonzero(np.cumsum(covered)[:n]))
    lines = [line for line in data.tobytes().split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    return (
        n, letters, int(_SYMBOL[data].sum()), len(lines) - len(set(lines)), len(lines), repeated,
        int(_CAPITAL[data].sum()), int(_MARK[data].sum()),
    )


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the `MEASURES` and ``failed``, a long with the bit of every failed rule, per row.

    Null counts as an empty text.  Repeated rows get equal entries.
    """

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(data) for data in text_bytes(batch.column("text"))], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, rows.T.copy())], names=["id", *MEASURES])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    measured = texts.mapInArrow(evaluate, f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(rule(), F.lit(1 << bit)).otherwise(0).cast("long") for bit, rule in enumerate(RULES.values())]
    return measured.select(F.col("id").alias(id_col), *MEASURES, sum(bits[1:], bits[0]).alias("failed"))


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed").bitwiseAND(policy_mask(policy)) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule, failing, failing_alone``.

    ``failing_alone`` counts the rows that dropping just this rule would keep.
    Rows are first counted per bit pattern, of which there are few.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).count()
    rules = [F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit")) for bit, rule in enumerate(RULES) if mask >> bit & 1]
    counted = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return (
        patterns.select("bits", "count", F.explode(F.array(*rules)).alias("r")).groupBy("r.rule")
        .agg(counted(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failing"), counted(F.col("bits") == F.col("r.bit")).alias("failing_alone"))
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdicts of the quality rules for every document of ``documents``."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base-1").alias("base_failed"), (~fails("web-1")).alias("kept"), "failed",
    )

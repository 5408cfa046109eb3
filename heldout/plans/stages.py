"""The training pipeline as four stages that hand over through saved tables.

1. ``counts``: parse and filter lines, split records into halves, count each
   trigram per half; the corpus totals are saved beside the counts.
2. ``statistics``: give each trigram the size and held-out total of its two
   count buckets.
3. ``model``: turn the statistics and the corpus total into probabilities.
4. ``text``: write the model as sorted text lines.

Each stage reads only the previous stages' saved output.  A stage's output
lives in an attempt folder and counts as done only once the attempt's
``done`` marker, written after all its tables committed, exists; a partly
written attempt is ignored and the stage is redone in a new attempt folder,
so a stopped run resumes from the last completed stage with identical
results.
"""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators.counts import require_complete_stats, select_stats
from heldout.operators.model import model_text_lines, probability, sort_model
from heldout.operators.records import parse_records
from heldout.plans.train import DEFAULT, TrainSettings, count_halves, statistics_from_counts
from heldout.sources import files
from heldout.sources.tables import save_table
from heldout.sources.text import write_text_lines

log = logging.getLogger(__name__)

STAGES = ("counts", "statistics", "model", "text")


def split_and_count(records: DataFrame, out_dir: str, seed: int = DEFAULT.seed) -> tuple[DataFrame, DataFrame]:
    """Stage 1: saves ``counts`` and, beside it, ``totals``; returns both read back."""
    counts = save_table(count_halves(records, (), seed), f"{out_dir}/counts")
    zero = F.lit(0).cast("long")
    totals = counts.agg(
        F.coalesce(F.sum("n_records"), zero).alias("total_records"),
        F.coalesce(F.sum(F.col("r0") + F.col("r1")), zero).alias("total_occurrences"),
    )
    totals = save_table(totals, f"{out_dir}/totals")
    return counts, totals


def bucket_statistics(counts: DataFrame, out_dir: str, nr: str = DEFAULT.nr) -> DataFrame:
    """Stage 2: saves the statistics table (ngram, r0, r1, nr0, nr1, tr01, tr10)."""
    wide = statistics_from_counts(counts, out_dir)
    return save_table(select_stats(wide, nr), f"{out_dir}/statistics")


def generate_probability(
    stats: DataFrame,
    totals: DataFrame,
    out_dir: str,
    total: str = DEFAULT.total,
    precision: str = DEFAULT.precision,
) -> DataFrame:
    """Stage 3: checks the statistics are complete and saves the model (ngram, probability)."""
    if total not in ("occurrences", "records"):
        raise ValueError(f"total must be 'occurrences' or 'records', not {total!r}")
    # N is read once from the one-row totals table saved in stage 1.
    n = F.lit(totals.first()[f"total_{total}"]).cast("long")
    p = probability(F.col("tr01"), F.col("tr10"), n, F.col("nr0"), F.col("nr1"), precision)
    model = require_complete_stats(stats).select("ngram", p)
    return save_table(model, f"{out_dir}/model")


def sort_results(model: DataFrame, out_dir: str) -> DataFrame:
    """Stage 4: writes the sorted text lines to ``out_dir/text``; returns them in order."""
    lines = model_text_lines(sort_model(model))
    write_text_lines(lines, f"{out_dir}/text")
    return lines


@dataclass
class StageRun:
    """Outcome of :func:`run_stages`."""

    run_dir: str
    completed: list[str] = field(default_factory=list)
    reused: list[str] = field(default_factory=list)
    failed: str | None = None
    error: str | None = None
    model: DataFrame | None = None

    @property
    def succeeded(self) -> bool:
        return self.failed is None and "text" in self.completed


def _attempt_dir(spark: SparkSession, stage_dir: str) -> tuple[str | None, str]:
    """(latest committed attempt or None, a fresh attempt folder)."""
    attempts = [a for a in files.list_children(spark, stage_dir) if a.startswith("attempt-")]
    done = [a for a in attempts if files.is_complete(spark, f"{stage_dir}/{a}/done")]
    committed = f"{stage_dir}/{done[-1]}" if done else None
    last = max((int(a.removeprefix("attempt-")) for a in attempts), default=0)
    fresh = f"{stage_dir}/attempt-{last + 1:04d}"
    return committed, fresh


def _identity(lines: DataFrame, line_col: str, settings: TrainSettings) -> str:
    """What a run computes: its settings, and the corpus by its files or, without files, by its content.

    A file counts with its length and time, so one replaced under its old name is noticed.
    """
    corpus = [" ".join(map(str, files.status(lines.sparkSession, uri))) for uri in sorted(lines.inputFiles())]
    if not corpus:
        hashed = F.xxhash64(line_col)
        corpus = [str(v) for v in lines.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed % 1_000_000_007)).first()]
    return json.dumps({"settings": asdict(settings), "corpus": hashlib.sha256("\n".join(corpus).encode()).hexdigest()}, sort_keys=True)


def _check_same_run(spark: SparkSession, run_dir: str, identity: str) -> None:
    """Notes what a new run computes; refuses to resume one that computes something else."""
    path = f"{run_dir}/identity"
    if not files.is_complete(spark, path):
        spark.createDataFrame([(identity,)], "identity string").coalesce(1).write.mode("overwrite").parquet(path)
    saved = spark.read.parquet(path).first()[0]
    if saved != identity:
        raise ValueError(f"{run_dir} holds a run with other settings or another corpus: {saved}, not {identity}")


def run_stages(
    lines: DataFrame,
    run_dir: str,
    settings: TrainSettings = DEFAULT,
    line_col: str = "line",
    stop_after: str | None = None,
) -> StageRun:
    """Runs the four stages in order under ``run_dir``, resuming completed ones.

    ``lines`` is the raw corpus.  A failing stage ends the run; later stages
    do not start.  ``stop_after`` ends the run after that stage, as an
    operator would stop a job between steps.  A folder that holds a run with
    other settings or another corpus is refused.
    """
    spark = lines.sparkSession
    _check_same_run(spark, run_dir, _identity(lines, line_col, settings))
    run = StageRun(run_dir)
    outputs: dict[str, DataFrame] = {}
    for stage in STAGES:
        stage_dir = f"{run_dir}/{stage}"
        committed, fresh = _attempt_dir(spark, stage_dir)
        try:
            if committed is not None:
                out = committed
                run.reused.append(stage)
                if stage == "counts":
                    outputs["counts"] = spark.read.parquet(f"{out}/counts")
                    outputs["totals"] = spark.read.parquet(f"{out}/totals")
                elif stage != "text":
                    outputs[stage] = spark.read.parquet(f"{out}/{stage}")
            else:
                _run_stage(stage, lines, line_col, outputs, fresh, settings)
                # The attempt's marker is written last: an attempt without it
                # was cut short and is ignored by later runs.
                spark.createDataFrame([], "done string").write.parquet(f"{fresh}/done")
        except Exception as exc:  # a failed stage ends the run
            log.error("stage %s failed: %s", stage, exc)
            run.failed, run.error = stage, str(exc)
            return run
        run.completed.append(stage)
        if stage == stop_after:
            break
    if "model" in outputs:
        run.model = outputs["model"]
    return run


def _run_stage(stage, lines, line_col, outputs, out, settings: TrainSettings) -> None:
    if stage == "counts":
        records = parse_records(lines, line_col)
        outputs["counts"], outputs["totals"] = split_and_count(records, out, settings.seed)
    elif stage == "statistics":
        outputs["statistics"] = bucket_statistics(outputs["counts"], out, settings.nr)
    elif stage == "model":
        outputs["model"] = generate_probability(
            outputs["statistics"], outputs["totals"], out, settings.total, settings.precision
        )
    else:
        sort_results(outputs["model"], out)


def empty_sorted_model(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "ngram string, context string, word string, probability double")


def cluster_run(spark: SparkSession, sequence_path: str, run_dir: str, settings: TrainSettings = DEFAULT) -> tuple[StageRun, DataFrame]:
    """Runs the four stages over a SequenceFile corpus, stopping at the first failure.

    Returns the run's outcome and the sorted model; after a failed stage no
    later stage starts and the model is empty.
    """
    from heldout.sources.sequence import read_sequence_lines

    run = run_stages(read_sequence_lines(spark, sequence_path), run_dir, settings, line_col="value")
    if not run.succeeded or run.model is None:
        return run, empty_sorted_model(spark)
    return run, sort_model(run.model)

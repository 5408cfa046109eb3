"""Models of running text, whose n-grams are shuffled once."""

from heldout.plans.jobs import train_and_write, train_running_text
from heldout.plans.train import AS_CODED, DEFAULT, count_halves, count_halves_by_context

# Records made up for the test: shared contexts, contexts that begin alike, odd characters, a tab and a missing unit.
WORDS = ["a", "ab", "a\x01", "é", "A,", "b\tc", "𝒳"]
RECORDS = [
    (f"{x} {y} {z}", None if (i + j) % 11 == 0 else str(unit), 1 + (i * j + k) % 4)
    for i, x in enumerate(WORDS)
    for j, y in enumerate(WORDS)
    for k, z in enumerate(WORDS)
    for unit in range((i + 2 * j + 3 * k) % 4)
]


def made_up(spark):
    return spark.createDataFrame(RECORDS, "ngram string, unit string, occurrences long").repartition(5)


def test_each_ngram_is_shuffled_once(spark):
    counts = count_halves_by_context(made_up(spark).localCheckpoint())
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, count_halves(made_up(spark)).collect()))


def test_same_model_in_the_same_order(spark, scratch):
    for name, settings in (("default", DEFAULT), ("as_coded", AS_CODED)):
        rows = train_running_text(made_up(spark), f"{scratch}/{name}", settings)
        assert "Exchange rangepartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
        want = train_and_write(made_up(spark), f"{scratch}/{name}_sorted", settings)
        assert rows.collect() == want.collect()
        texts = [sorted(r.value for r in spark.read.text(f"{scratch}/{x}/text").collect()) for x in (name, f"{name}_sorted")]
        assert texts[0] == texts[1]

"""Finding secrets with character models of random strings and ordinary identifiers.

Fixed patterns give the certain secrets: assigned values, access keys and long
hexadecimal strings.  Every other long token is judged by two first-order
Markov models over its characters, one trained on random strings and one on
ordinary identifiers.  A token whose log-likelihood ratio per character favours
the random model is reported too.  How far it must do so is set on samples that
the models were not trained on.

Everything is DataFrame code.  The models are one table of character pairs, of
which there are at most 65 x 65.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.text_spans import apart, let, match_spans, span_list
from heldout.sources.tables import new_run_dir, read_table, save_table

KINDS = ("assign", "access", "hex")
# Names in either case; a value never gives characters back, as nothing follows it.
ASSIGN = r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]++"
VALUE = r"[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$"
# A run that is too short from its start is too short from anywhere, so the least length can stand here.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
TOKEN = r"(?:\G|(?<![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{16,}+"
HINT = r"[:=]|AKIA|[0-9a-f]{24}|[A-Za-z0-9+/_=-]{16}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-"
SIZE = len(ALPHABET) + 1
MIN_LENGTH = 16
PER_CLASS = 20_000


def certain_secrets(text: Column) -> Column:
    """Spans of the fixed patterns, by start, then kind; failing matches are dropped."""
    value = lambda s: F.regexp_extract(_after_name(s["match"]), VALUE, 1)
    keep = {"assign": lambda s: F.length(value(s)) >= 6, "access": lambda s: F.lit(True), "hex": lambda s: F.lit(True)}
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
    named = lambda kind: lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    found = [F.transform(F.filter(match_spans(text, patterns[kind]), keep[kind]), named(kind)) for kind in KINDS]
    return in_order(F.concat(*found))


def _after_name(match: Column) -> Column:
    """An assignment from its first colon or equals sign on."""
    return F.regexp_extract(match, r"^[^:=]*([:=].*)$", 1)


def in_order(spans: Column) -> Column:
    """Spans by start, then kind as listed, other kinds last."""
    order = F.array(*map(F.lit, KINDS))
    place = lambda s: (F.array_position(order, s["kind"]).cast("int") + len(KINDS)) % (len(KINDS) + 1)
    return F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(place(a) - place(b)))


def character_pairs(samples: DataFrame) -> DataFrame:
    """Counts of neighbouring characters in ``samples(token, random)``: ``random, pair, count``."""
    places = F.sequence(F.lit(1), F.length("token") - 1)
    pairs = F.transform(places, lambda i: F.substring(F.col("token"), i, F.lit(2)))
    return samples.where(F.length("token") > 1).select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count()


def fit_models(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of every character pair, random against ordinary.

    The pair of characters ``a`` and ``b`` stands at ``place(a) * 65 + place(b)``,
    with the places of `ALPHABET` and 0 for any other character.  Every fourth
    sample of a scanned length is held out to find the ratio that parts the
    classes best, which is then taken off, so that 0 is the border.
    """
    held_out = (F.length("token") >= MIN_LENGTH) & (F.pmod(F.xxhash64("token"), F.lit(4)) == 0)
    ratios = pair_ratios(samples.where(~held_out))
    border = best_border(samples.where(held_out), ratios)
    return [r - border for r in ratios]


def best_border(samples: DataFrame, ratios: list[float]) -> float:
    """The `randomness` that parts ``samples(token, random)`` with the fewest errors, as a share of each class.

    Where several do so equally well it is the middle of them; without samples
    of both classes it is 0.
    """
    scores = samples.select("random", F.round(randomness(F.col("token"), ratios), 2).alias("score")).groupBy("random", "score").count().collect()
    total = {c: sum(r["count"] for r in scores if r["random"] == c) for c in (True, False)}
    if not all(total.values()):
        return 0.0
    places = sorted({r["score"] for r in scores})
    borders = [(a + b) / 2 for a, b in zip(places, places[1:])]
    wrong = {b: sum(r["count"] / total[r["random"]] for r in scores if (r["score"] > b) != r["random"]) for b in borders}
    best = [b for b in borders if wrong[b] <= min(wrong.values()) + 1e-9]
    return (best[0] + best[-1]) / 2 if best else 0.0


def pair_ratios(samples: DataFrame) -> list[float]:
    """The log-likelihood ratios of `fit_models` before the border is taken off."""
    place = {c: i + 1 for i, c in enumerate(ALPHABET)}
    counts = {True: [0.5] * SIZE**2, False: [0.5] * SIZE**2}
    known = character_pairs(samples).withColumn("pair", F.regexp_replace("pair", "[^A-Za-z0-9_-]", "."))
    for row in known.groupBy("random", "pair").agg(F.sum("count").alias("count")).collect():
        a, b = (place.get(c, 0) for c in row["pair"])
        counts[row["random"]][a * SIZE + b] += row["count"]
    logs = {}
    for random, table in counts.items():
        rows = [sum(table[a * SIZE : (a + 1) * SIZE]) for a in range(SIZE)]
        logs[random] = [math.log(n / rows[i // SIZE]) for i, n in enumerate(table)]
    return [r - o for r, o in zip(logs[True], logs[False], strict=True)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio per character pair; above 0 a token looks random."""
    table = F.array(*map(F.lit, ratios))
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1)))
    add = lambda total, i: total + F.get(table, place(i) * SIZE + place(i + 1))
    pairs = F.length(token) - 1
    return F.aggregate(F.sequence(F.lit(1), pairs), F.lit(0.0), add) / pairs


def with_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, certain, tokens``: the certain secrets and all other long tokens of every text.

    A null or empty text has none; repeated rows each give a row.
    """
    text = F.coalesce("text", F.lit(""))
    hinted = F.regexp_like(text, F.lit(HINT))
    rows = docs.select("doc_id", text.alias("text"))
    both = let(certain_secrets(F.col("text")), lambda c: F.struct(c.alias("certain"), apart(match_spans(F.col("text"), TOKEN), c).alias("tokens")))
    found = rows.withColumn("found", F.when(hinted, both))
    types = found.schema["found"].dataType
    return found.select("doc_id", *(F.coalesce(F.col("found")[c], F.array().cast(types[c].dataType)).alias(c) for c in ("certain", "tokens")))


def training_samples(docs: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """``token, random`` for `fit_models`, from at most ``per_class`` texts and as many random strings.

    Ordinary identifiers are words of the texts, alone and joined as programs
    and paths join them, and rules of one repeated character.  Random strings
    are hashes, written in hexadecimal, in both base 64 alphabets and in letters only.
    """
    word = F.regexp_extract("text", r"(?:^|\s)([A-Za-z]{4,24})(?=[\s.,])", 1)
    later = F.regexp_extract("text", r"(?:\s[^\s]*){20}\s([A-Za-z]{4,24})(?=[\s.,])", 1)
    long_word = F.regexp_extract("text", r"(?:^|\s)([A-Za-z]{12,40})(?=[\s.,])", 1)
    # too short to be held out: another character's rule says nothing about this one
    rule = F.repeat(F.substring(F.lit(f"{ALPHABET}+/="), (F.pmod(F.xxhash64("doc_id"), F.lit(SIZE + 2)) + 1).cast("int"), F.lit(1)), F.lit(MIN_LENGTH - 1))
    joined = F.array(
        F.concat_ws("_", word, later), F.concat(word, F.initcap(later)), F.concat_ws("-", later, word), F.concat_ws("/", word, later, word),
        F.upper(F.concat_ws("_", later, word)), F.upper(F.concat(word, later)), F.lower(F.concat(later, word)), long_word, rule,
    )
    # by the hash alone a few more than wanted pass, so what is sorted does not grow with the corpus
    chance = 1.2 * per_class / max(docs.count(), 1)
    likely = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(chance, 1.0) * (1 << 30))
    ordinary = (
        docs.where(likely).select("doc_id", joined.alias("tokens")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        .select(F.explode("tokens").alias("token"))
    )
    seed = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(seed)), "=", "")
    letters = F.substring(F.regexp_replace(mixed, "[^A-Za-z]", ""), F.lit(1), (F.col("id") % 17 + MIN_LENGTH).cast("int"))
    forms = F.array(seed, F.upper(seed), mixed, F.translate(mixed, "+/", "-_"), letters, F.lower(letters), F.upper(letters))
    random = docs.sparkSession.range(per_class).select(F.get(forms, (F.col("id") % 7).cast("int")).alias("token"))
    return ordinary.withColumn("random", F.lit(False)).unionByName(random.withColumn("random", F.lit(True)))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document of ``documents``: counts, positions and a digest of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    run_dir = new_run_dir(spark, "secrets")
    found = save_table(with_secrets(docs), f"{run_dir}/spans")
    ratios = fit_models(save_table(training_samples(docs), f"{run_dir}/samples"))
    looks_random = lambda s: randomness(s["match"], ratios) > 0
    named = lambda s: F.struct(F.lit("random").alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    added = F.transform(F.filter("tokens", looks_random), named)
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(F.col("certain")), 256).alias("base_sha256"),
        span_list(in_order(F.concat("certain", added))).alias("spans"),
    )

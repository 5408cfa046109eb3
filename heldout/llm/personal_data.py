"""Finding and masking personal data by weak supervision.

Strict patterns give the certain spans: e-mail and IP addresses, card and phone
numbers.  Looser patterns propose further spans, such as ``name (at) host`` or a
national phone number.  Three labelers vote on every proposal: a pattern for
its exact shape, a gazetteer of address endings and number prefixes, and the
words before it.  Expectation-maximisation estimates from the votes alone how
reliable each labeler is, and the resulting probabilities train the final
classifier, a naive Bayes model over features of the span and the words before it.

Everything is DataFrame code.  Only counts of vote and feature combinations,
of which there are a few hundred, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.text_spans import apart, cut, match_spans, replace_spans, span_list, text_blocks
from heldout.sources.tables import new_run_dir, read_table, save_table

KINDS = ("email", "ip", "card", "phone")
# A match starts where a run of its characters starts or where the match before ended,
# and never gives back characters, so that the search stays linear in long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
# A run with too few digits from its start has too few from anywhere, so the least number can stand here.
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# North American, French, Spanish and German numbers
NATIONAL = "|".join([
    r"(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[\x20.-]?)[0-9]{3}[\x20.-]?[0-9]{4}",
    r"0[1-9](?:[\x20.-]?[0-9]{2}){4}",
    r"[6-9][0-9]{2}(?:[\x20.-]?[0-9]{3}){2}|[6-9][0-9]{2}(?:[\x20.-][0-9]{2}){3}",
    r"(?:\(0[1-9][0-9]{1,3}\)\x20?|0[1-9][0-9]{1,3}(?:\x20?[/-]\x20?|\x20))[0-9]{3,4}\x20?[0-9]{2,5}|01[5-7][0-9]{8,9}",
])
DOTTED_PAIRS = r"^0[1-9](?:\.[0-9]{2}){4}$"
GAP = r"(?:\x20?\(0\))?[\x20./-]{0,3}"
DIGITS = rf"(?:\([0-9]{{1,5}}\){GAP}[0-9](?:{GAP}[0-9]){{2,13}}|[0-9](?:{GAP}[0-9]){{7,14}})"

LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[a-z0-9-]{1,63}(?:\x20?(?:[(\[]dot[)\]]|\.)\x20?[a-z0-9-]{1,63}){1,8}",
    # national forms first, so that two numbers in a row are told apart, then any 8 to 15 digits
    "phone": rf"(?<![0-9A-Za-z_+])(?<![0-9][.,/:-])(?:{NATIONAL}|{DIGITS})(?![0-9A-Za-z_]|[.,/:-][0-9])",
}
EXACT = {"email": r"(?i)^[a-z][a-z0-9._-]+\x20?.at.\x20?[a-z0-9-]+\x20?(.dot.|\.)\x20?[a-z]{2,10}$", "phone": rf"^(?:{NATIONAL})$"}
GAZETTEER = {"email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk)$", "phone": r"^\(?(0[1-9]|800|888|877|866|555|[67][0-9]{2}[\x20.-]?[0-9]{2,3}[\x20.-]?[0-9]{2,3}[\x20.-]?([0-9]{2})?$)|555"}
CUES = {
    "email": r"(?i)(e-?mail|mail|contact|write|reach|kontakt|correo|courriel|adresse)[^.]*$",
    "phone": r"(?i)(phone|call|tel|mobile|fax|contact|ruf|handy|llame|appel)[^.]*$",
}
TEXT_WITH_DATA = r"[0-9@]|[(\[][aA][tT][)\]]"


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int") * (2 - place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def certain_spans(text: Column) -> Column:
    """Spans of the strict patterns, by kind, then start; failing matches are dropped."""
    keep = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.regexp_like(s["match"], F.lit(rf"^{PART}(?:\.{PART}){{3}}$")),
        "card": lambda s: F.when(F.length(_digits(s["match"])).between(16, 19), luhn_valid(_digits(s["match"]))).otherwise(False),
        "phone": lambda s: F.length(_digits(s["match"])).between(8, 15),
    }
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
    named = lambda kind: lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    found = [F.transform(F.filter(match_spans(text, patterns[kind]), keep[kind]), named(kind)) for kind in KINDS]
    return F.concat(*found)


def loose_spans(text: Column) -> Column:
    """Matches of the loose patterns with a plausible number of digits, in a field per kind."""
    plausible = {"email": lambda s: F.lit(True), "phone": lambda s: F.length(_digits(s["match"])).between(8, 15)}
    return F.struct(*[F.filter(match_spans(text, pattern), plausible[kind]).alias(kind) for kind, pattern in LOOSE.items()])


def open_spans(loose: Column, certain: Column) -> dict[str, list[Column]]:
    """The `loose_spans` that ``certain`` leaves open, as arrays by kind."""
    # the first four of five dotted pairs look like an address, which never has five
    dotted = lambda s: F.regexp_like(s["match"], F.lit(DOTTED_PAIRS))
    numbers = F.filter(certain, lambda c: c["kind"] != "ip")
    return {
        "email": [apart(loose["email"], certain)],
        "phone": [apart(F.filter(loose["phone"], lambda s: ~dotted(s)), certain), apart(F.filter(loose["phone"], dotted), numbers)],
    }


def proposed_spans(text: Column, blocks: Column, left_open: dict[str, list[Column]]) -> Column:
    """The `open_spans` with the labelers' votes and the features; ``blocks`` are the text's."""

    def judge(kind: str):
        def votes(s: Column) -> Column:
            before = cut(text, blocks, F.greatest(s["start"] - 30, F.lit(0)), F.least(s["start"], F.lit(30)))
            like = lambda column, pattern: F.regexp_like(column, F.lit(pattern)).cast("int")
            return F.struct(
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                F.array(like(s["match"], EXACT[kind]), like(s["match"], GAZETTEER[kind]), like(before, CUES[kind])).alias("votes"),
                F.array(
                    F.concat(F.lit("digits "), F.least(F.length(_digits(s["match"])), F.lit(20))),
                    F.concat(F.lit("first "), F.translate(F.substring(s["match"], 1, 1), "123456789", "111111111")),
                    F.concat(F.lit("gaps "), F.least(F.length(F.regexp_replace(s["match"], r"[^\x20()\[\]./-]", "")), F.lit(9))),
                    F.concat(F.lit("cue "), like(before, CUES[kind])),
                ).alias("features"),
            )

        return votes

    return F.concat(*[F.transform(spans, judge(kind)) for kind, arrays in left_open.items() for spans in arrays])


def with_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row, text, certain, proposed`` for every row; ``row`` holds its columns."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Columns step by step: Spark plans one deeply nested expression very slowly.
    searched = F.when(F.regexp_like("text", F.lit(TEXT_WITH_DATA)), F.col("text")).otherwise("")
    found = rows.withColumn("searched", searched)
    text = F.col("searched")
    found = found.withColumns({"certain": certain_spans(text), "loose": loose_spans(text), "blocks": text_blocks(text)})
    left_open = {f"{kind}_{i}": spans for kind, arrays in open_spans(F.col("loose"), F.col("certain")).items() for i, spans in enumerate(arrays)}
    found = found.withColumns(left_open)
    by_kind = {kind: [F.col(c) for c in left_open if c.startswith(kind)] for kind in LOOSE}
    return found.select("row", "text", "certain", proposed_spans(text, F.col("blocks"), by_kind).alias("proposed"))


def labeler_reliability(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """The probability that a proposal is personal data, per combination of votes.

    ``counts`` says how often each combination occurs.  Expectation-
    maximisation of a two-class model with independent labelers; it starts
    from the belief that labelers are right more often than not.
    """
    if not counts:
        return {}
    size, total = len(next(iter(counts))), sum(counts.values())
    prior, hit, false_alarm = 0.5, [0.8] * size, [0.2] * size
    for _ in range(rounds):
        belief = {}
        for votes in counts:
            yes, no = prior, 1 - prior
            for vote, h, f in zip(votes, hit, false_alarm, strict=True):
                yes, no = yes * (h if vote else 1 - h), no * (f if vote else 1 - f)
            belief[votes] = yes / (yes + no)
        real = sum(counts[v] * p for v, p in belief.items())
        prior = min(max(real / total, 0.01), 0.99)
        for i in range(size):
            # one made-up vote each way keeps the rates away from 0 and 1
            hit[i] = (1 + sum(counts[v] * p for v, p in belief.items() if v[i])) / (2 + real)
            false_alarm[i] = (1 + sum(counts[v] * (1 - p) for v, p in belief.items() if v[i])) / (2 + total - real)
            if hit[i] < false_alarm[i]:
                hit[i] = false_alarm[i] = (hit[i] + false_alarm[i]) / 2
    return belief


def fit_classifier(proposed: DataFrame) -> dict[tuple[str, str], float]:
    """Log-odds of every span feature per kind, from ``proposed`` arrays in a saved table."""
    spans = proposed.select(F.explode("proposed").alias("s")).groupBy("s.kind", "s.votes", "s.features").count().collect()
    weights = {}
    for kind in LOOSE:
        rows = [r for r in spans if r["kind"] == kind]
        counts = defaultdict(int)
        for r in rows:
            counts[tuple(r["votes"])] += r["count"]
        belief = labeler_reliability(counts)
        real, other = defaultdict(float), defaultdict(float)
        for r in rows:
            p = belief[tuple(r["votes"])]
            for feature in ["", *r["features"]]:
                real[feature] += r["count"] * p
                other[feature] += r["count"] * (1 - p)
        for feature in real:
            odds = (real[feature] + 0.5) / (other[feature] + 0.5)
            base = (real[""] + 1) / (other[""] + 1)
            weights[kind, feature] = math.log(odds if feature == "" else odds / base)
    return weights


def accepted_spans(certain: Column, proposed: Column, weights: dict[tuple[str, str], float]) -> Column:
    """The certain spans and the proposals that the classifier accepts, by kind, then start."""
    added = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    if weights:
        table = F.create_map(*[F.lit(x) for (kind, feature), w in weights.items() for x in (f"{kind} {feature}", w)])
        weight = lambda kind, feature: F.coalesce(F.element_at(table, F.concat_ws(" ", kind, feature)), F.lit(0.0))
        score = lambda s: F.aggregate(s["features"], weight(s["kind"], F.lit("")), lambda total, f: total + weight(s["kind"], f))
        plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        added = F.transform(F.filter(proposed, lambda s: score(s) > 0), plain)
    order = F.array(*map(F.lit, KINDS))
    place = lambda s: F.array_position(order, s["kind"]).cast("int")
    return F.array_sort(
        F.concat(certain, added),
        lambda a, b: F.when(place(a) != place(b), place(a) - place(b)).otherwise(a["start"] - b["start"]),
    )


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``[EMAIL]``.

    Texts without personal data, null and empty ones stay as they are, and so
    do all other columns.
    """
    found = with_spans(docs, text_col)
    # Unfiltered: a filter on proposals would repeat the searches for each of them.
    votes = save_table(found.select("proposed"), f"{new_run_dir(docs.sparkSession, 'personal-data')}/votes")
    weights = fit_classifier(votes)
    found = found.select("row", "text", accepted_spans(F.col("certain"), F.col("proposed"), weights).alias("spans"))
    found = replace_spans(found, "text", "spans", lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    text = F.when(F.size("spans") > 0, F.col("text")).otherwise(F.col("row")[text_col])
    return found.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document of ``documents``: counts, positions and a digest of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_spans(docs).select("row.doc_id", "certain", "proposed")
    found = save_table(found, f"{new_run_dir(spark, 'personal-data')}/spans")
    weights = fit_classifier(found.where(F.size("proposed") > 0))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(F.col("certain")), 256).alias("base_sha256"),
        span_list(accepted_spans(F.col("certain"), F.col("proposed"), weights)).alias("spans"),
    )

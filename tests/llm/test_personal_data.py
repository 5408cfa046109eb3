"""Certain spans against a plain search, and what the labelers add.  All data here is made up."""

import random
import re
from hashlib import sha256

from heldout.llm.personal_data import document_personal_data, labeler_reliability, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def plain_search(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in PATTERNS.items()}


def made_up_texts():
    rng = random.Random(5)
    parts = ["a.b@c.d", "x@y", "@", "é", "😀", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.4", "4111111111111111", "4111 1111-1111 1111",
             "+1 (555) 555-2485", "+49 30 1234567", "+12", " ", " ", "_d@e.f", "..", "--", "1", "a", "\n", "+", "(", "4111 1111 1111 1112", "%x+y@h-h.co.uk."]
    return [None, "", "plain words", "a@" * 9, "1." * 5000, "9" * 30000, "a" * 50000 + "@", "x@y." + "b." * 4000] + [
        "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(400)
    ]


def test_certain_spans_equal_plain_search(spark, scratch):
    texts = dict(enumerate(made_up_texts()))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in document_personal_data(spark, scratch).collect():
        want = plain_search(texts[row.doc_id])
        listed = [f"{k}:{a}:{b}" for k, spans in want.items() for a, b in spans]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, want.values())), texts[row.doc_id]
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert set(filter(None, row.spans.split(","))) >= set(listed)


def test_masking_keeps_the_rest_and_adds_voted_spans(spark):
    texts = ["Please call (312) 555-0142 now", "é mail bob.x (at) mail (dot) com!", "a@b.c and 1.2.3.4", "version 200 3000 40000 of it", None, "", "ok"]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts * 30)], "id long, text string, row string")
    got = mask_personal_data(docs)
    assert got.columns == docs.columns and got.count() == len(texts) * 30
    assert [r.text for r in got.orderBy("id").limit(len(texts)).collect()] == [
        "Please call [PHONE] now", "é mail [EMAIL]!", "[EMAIL] and [IP]", "version 200 3000 40000 of it", None, "", "ok"
    ]
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_national_phone_numbers_are_masked(spark):
    # made-up numbers in French, German, Spanish and North American forms
    numbers = ["01 23 45 67 89", "06.12.34.56.78", "0171 2345678", "030 12345678", "612 34 56 78", "0612345678", "5551234567"]
    other = ["born 2024-01-15 there", "pi is 3.1415926535 or so", "order 10002000300 came", "from 1990-1995 on", "build 20240115 is out"]
    texts = [f"Please call {n}." for n in numbers] + [f"It is {n} now" for n in numbers[:5]] + other
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 20)], "id long, text string")
    got = [r.text for r in mask_personal_data(docs).orderBy("id").limit(len(texts)).collect()]
    assert got == ["Please call [PHONE]."] * len(numbers) + ["It is [PHONE] now"] * 5 + other


def test_reliability_follows_the_agreeing_labelers():
    belief = labeler_reliability({(1, 1, 0): 45, (1, 1, 1): 45, (0, 0, 1): 50, (0, 0, 0): 50, (1, 0, 0): 3})
    assert belief[1, 1, 0] > 0.95 and belief[0, 0, 1] < 0.05


def test_many_numbers_in_one_text(spark):
    text = " ".join(f"call {555 if i % 2 else '+1 555'}-{i % 900 + 100}-{i % 9000 + 1000}," for i in range(16000))
    masked = mask_personal_data(spark.createDataFrame([(text,)], "text string")).first().text
    assert masked == " ".join(["call [PHONE],"] * 16000)

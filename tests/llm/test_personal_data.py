"""Personal data in texts. All addresses, numbers and accounts here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from salesmart.llm.personal_data import luhn, mod97, personal_data, spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text: str) -> list[tuple[str, int, int]]:
    """The certain spans by the plain patterns, one after another."""
    out = []
    for kind, pattern in PLAIN.items():
        for found in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", found.group())
            if (
                (kind == "ip" and any(int(part) > 255 for part in found.group().split(".")))
                or (kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)))
                or (kind == "phone" and not 9 <= len(digits) <= 15)
            ):
                continue
            out.append((kind, *found.span()))
    return out


def test_certain_spans_equal_a_plain_search():
    rng = random.Random(4)
    parts = [*"1-. @a+()_éx", "25", "300", "5555", "4111111111111111", "b.c", "10.2.030", ".300.25"]
    seen = set()
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 40)))
        certain = [s[:3] for s in spans(text) if s[4]]
        assert certain == plain_search(text), text
        seen |= {kind for kind, *_ in certain}
    assert seen == set(PLAIN)


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("DE89370400440532013000") and not mod97("DE88370400440532013000")


def test_weaker_forms_need_a_checksum_or_a_word_nearby():
    def found(text):
        return [(kind, text[start:end]) for kind, start, end, *_ in spans(text)]

    assert found("Call (555) 123-4567 today") == [("phone", "(555) 123-4567")]
    assert found("Lot (555) 123-4567 today") == []
    cards = "4111111111111111 5500005555555559"
    assert found(f"Paid with {cards}.") == [("card", c) for c in cards.split()]
    assert found("SEND TO DE89 3704 0044 0532 0130 00 AND WAIT") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found("SEND TO DE88 3704 0044 0532 0130 00 AND WAIT") == []


def test_every_text_gets_an_array(spark):
    long = "1 " * 200_000 + "é a@b.example"
    texts = [None, "", " \n", "a@b.example", "a@b.example", long, "1" * 100_000, "+" * 1000, "@" * 1000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    rows = docs.select("doc_id", personal_data(F.col("text")).alias("found")).collect()
    got = {r.doc_id: [tuple(s)[:3] for s in r.found] for r in rows}
    assert got[3] == got[4] == [("email", 0, 11)]
    assert got[5][0] == ("email", len(long) - 11, len(long))
    assert all(got[i] == [] for i in (0, 1, 2, 6, 7, 8))
    assert docs.limit(0).select(personal_data(F.col("text"))).collect() == []

"""Small made-up texts for the tests, odd ones included."""

import random

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, shard int, count string"

#: Null and blank texts, a repeated row, a row without an id, one very long text.
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "One  TWO"), (905, "x"),
       (906, "same row here twice, word for word"), (906, "same row here twice, word for word"),
       (None, "a text without an id that nobody else has"), (907, "véry löng " * 20_000)]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(words))


def frame(spark, rows):
    """Documents with two more columns, whose names operators use for their own."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)


def words(text):
    out = text or ""
    for c in WHITE:
        out = out.replace(c, " ")
    return [w for w in out.split(" ") if w]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)

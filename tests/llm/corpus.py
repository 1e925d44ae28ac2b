"""Small made-up corpora for the tests; none of the text is real."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, key string"
WORDS = [a + b for a in "ba ce di fo gu ka le mi".split() for b in "n r s t l m".split()]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def texts(seed=1, n=60):
    """Plain texts, copies, near copies, a shared passage, and odd ones."""
    rng = random.Random(seed)
    plain = ["\n".join(sentence(rng, rng.randint(6, 20)) for _ in range(rng.randint(1, 9))) for _ in range(n)]
    passage = "\n".join(sentence(rng, 15) for _ in range(6))
    near = []
    for text in plain[:20]:
        words = text.split(" ")
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        near.append(" ".join(words))
    shared = [f"{a}\n{passage}\n{b}" for a, b in zip(plain[20:30], plain[30:40])]
    odd = [None, "", " \n\t ", "One", "one", "Ünï çødé x. İ ǅ", "the the " * 60, plain[0] * 30, "\n".join(["Same line here."] * 9)]
    return plain + plain[:10] + near + shared + odd


def documents(spark, rows=None):
    """A documents table with extra columns whose names operators use themselves, and repeated and null ids."""
    rows = texts() if rows is None else rows
    ids = [None if i % 29 == 3 else i - (i % 31 == 5) for i in range(len(rows))]
    data = [(i, t, "en", "s", len(t or ""), "own", "own") for i, t in zip(ids, rows)]
    return spark.createDataFrame(data + data[:2], DOCUMENTS)

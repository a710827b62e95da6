"""Small made-up corpora with odd rows, built from a few syllables."""

import random

SYLLABLES = ["the", "an", "er", "ti", "on", "ché", "ß", "re", "ou", "nd", "ble", "sh"]


def words(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def corpus(seed=7, n=60):
    """(doc_id, text): fresh texts, exact copies with other white space, near copies, a
    passage that many texts share, a long repetition, empty and null texts."""
    rng = random.Random(seed)
    passage = words(rng, 40)
    texts = [words(rng, rng.randint(1, 120)) for _ in range(n)]
    for i in range(0, n, 6):
        texts[i] = texts[i] + "\n" + passage + " " + words(rng, 5)
    for i in range(n // 2):
        t = rng.choice(texts[:n])
        w = t.split(" ")
        w[rng.randrange(len(w))] = rng.choice(["x", "yy", ""])
        texts += [t.replace(" ", "\t ", 1), " ".join(w)]
    texts += ["", None, None, " \n", "a", "a", "one two three four", "ONE two three four", "na " * 400, "na " * 300, "😀" * 60, "z" * 1500]
    return list(enumerate(texts, start=3))


SCHEMA = "doc_id long, text string"

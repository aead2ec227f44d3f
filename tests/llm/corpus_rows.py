"""Small corpora that the tests build: invented words, near copies and odd rows."""

import random


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(n))


def documents(seed: int = 5) -> list[tuple]:
    """``(doc_id, text)`` with exact and near copies, short, blank, null and repeated rows, and a long text."""
    rng = random.Random(seed)
    rows = []
    for i in range(30):
        text = sentence(rng, rng.randint(3, 120))
        rows.append((len(rows), text))
        for _ in range(i % 4):
            words = text.split()
            words[rng.randrange(len(words))] = "zzz"
            rows.append((len(rows), "  ".join(words).upper() if i % 3 == 0 else " ".join(words)))
    long = sentence(rng, 6_000)
    rows += [(500, long), (501, long + " end"), (502, None), (503, ""), (504, " \n\t "), (505, "Ein Öl"), (506, "ein Öl"), (None, "ein Öl")]
    return rows + rows[:3]

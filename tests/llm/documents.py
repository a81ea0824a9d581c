"""Small document tables for the operator tests. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, size string, id string, target long"
SYLLABLES = ["an", "be", "co", "du", "el", "fi", "go", "hu", "il", "ka", "lo", "mi", "né", "or", "pu"]


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, rows):
    """Rows of (doc_id, text[, source]); the other columns clash with names used inside."""
    return spark.createDataFrame(
        [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None, "x", "y", "z", 7) for r in rows], SCHEMA)


def odd_rows(seed=5):
    """Copies, near copies, nulls, empty and blank texts, one long text and repeated rows."""
    rng = random.Random(seed)
    base = [prose(rng, n) for n in (3, 40, 60, 120, 300, 2, 1)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(20 + i, t.replace(" ", "\n\t", 3)) for i, t in enumerate(base)]
    rows += [(40 + i, t + " " + prose(rng, 1)) for i, t in enumerate(base)]
    for i in range(12):
        words = base[3].split()
        words[rng.randrange(len(words))] = prose(rng, 1)
        rows.append((60 + i, " ".join(words)))
    rows += [(80, None), (81, ""), (82, " \n "), (83, None), (84, "ÉÀ ÉÀ"), (85, "éà éà"), (86, prose(rng, 30_000))]
    rows += [(90, base[1]), (90, base[1]), (91, "A A A A A A"), (92, "a a a a a a a a")]
    return rows

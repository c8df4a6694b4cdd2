import random

import pytest


def made_up_texts(seed: int, rows: int = 120) -> list[tuple]:
    """Invented documents: shared passages, copies, runs of one word, odd and empty texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    words = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passages = [words(n) for n in (12, 40, 60, 90)]
    texts: list[str | None] = [None, "", " ", "\n\t", "a", "na " * 200, "na " * 90 + words(5), "x" * 400, "x" * 170, "日本語のテキスト" * 30]
    texts += [(words(n) + " ") * times for n, times in ((7, 9), (20, 3), (30, 2), (11, 5), (3, 20))]
    while len(texts) < rows:
        kind = rng.random()
        if kind < 0.2 and len(texts) > 20:
            texts.append(rng.choice(texts))
        elif kind < 0.4 and len(texts) > 20:
            changed = (rng.choice(texts) or "a b").split(" ")
            changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
        elif kind < 0.7:
            texts.append(words(rng.randint(0, 80)) + rng.choice([" ", "\n", "", "  "]) + rng.choice(passages) + " " + words(rng.randint(0, 50)))
        else:
            texts.append(words(rng.randint(1, 200)))
    ids = rng.sample(range(1000), rows)
    return list(zip(ids, texts, strict=True))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    rows = made_up_texts(7)
    return [*rows, *rows[40:44], (None, rows[30][1]), (None, None), (rows[50][0], rows[60][1])]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The invented documents with columns named like those that operators make inside."""
    rows = [(i, t, "names", "row_key") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, name string, row_key string").repartition(5)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.filter("false")

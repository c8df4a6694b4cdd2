"""Personal data and secrets. All names, numbers and keys here are made up for the tests."""

import random
import re
import string
import time
import uuid

import pytest

from telemflow.llm import personal_data, secrets


@pytest.fixture(scope="module")
def lines():
    """Random strings of the characters and words that the rules are about."""
    rng = random.Random(5)
    signs = ["@", ".", "-", "+", " ", "(", ")", "1", "25", "255", "256", "4111 1111 1111 1111", "0007", "a", "b.c", "é", "_", "%", "\n", "10.0.0.1", "+1 (736) 555-2678", "x@y.org", "AKIA", "ABCD1234", "password", "Token", "api_key", "apikey", "=", ":", '"', "'", "ſecret", "deadbeef", "0123456789ab", "://"]
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(6000)]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def test_base_spans_equal_plain_patterns(lines):
    digits = lambda x: re.sub("[^0-9]", "", x)
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    seen = set()
    for line in lines:
        expected = [(kind, m.start(), m.end()) for kind, (p, valid) in patterns.items() for m in re.finditer(p, line) if valid(m[0])]
        assert [x for x in personal_data.find_spans(line) if x[0] in patterns] == expected
        seen |= {x[0] for x in expected}
    assert seen == set(patterns)


def test_announced_accounts_and_logins():
    text = "IBAN: GB82 WEST 1234 5698 7654 32, IBAN: GB83 WEST 1234 5698 7654 32, account no 12345678. see ftp://ann:pw@host.example/x"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.find_spans(text) if kind in ("account", "login")]
    assert found == [("login", "ftp://ann:pw@host.example"), ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "12345678")]


def test_base_secrets_equal_plain_patterns(lines):
    either = "".join
    word = lambda w: either(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w)
    names = "|".join([*map(word, ("password", "passwd", "secret", "token")), word("api") + "_?" + word("key")])
    patterns = {
        "assign": (rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    seen = set()
    for line in lines:
        expected = [(kind, m.start(), m.end()) for kind, (p, valid) in patterns.items() for m in re.finditer(p, line) if valid(m)]
        order = list(patterns)
        assert [x for x in secrets.find_spans(line) if x[0] in patterns] == sorted(expected, key=lambda x: (x[1], order.index(x[0])))
        seen |= {x[0] for x in expected}
    assert seen == set(patterns)


def test_strings_beside_other_spans(lines):
    rng = random.Random(3)
    for line in ["=".join(rng.choice(["a1" * 12, "token", "AKIA" + "A1" * 9, "0f" * 13, " ", "x"]) for _ in range(12)) for _ in range(500)] + lines:
        taken = sorted((a, b) for kind, a, b in secrets.find_spans(line) if kind != "random")
        strings = list(secrets.LONG.finditer(line))
        assert secrets.outside(strings, taken) == [m for m in strings if not any(a < m.end() and m.start() < b for a, b in taken)]


def test_long_logs_take_seconds():
    rng = random.Random(8)
    log = "\n".join(f"token={rng.getrandbits(64):x} /srv/data/part-{i:05d}-of-90000/file-{i}.txt" for i in range(70_000))
    start = time.process_time()
    assert len(secrets.find_spans(log)) >= 65_000
    assert time.process_time() - start < 60


def test_random_strings_are_told_from_words():
    rng = random.Random(9)
    words = ["user", "Account", "page", "index", "Handler", "version", "2024", "12", "request", "Id", "table", "_"]
    keys = ["".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40)) for _ in range(300)]
    names = ["".join(rng.choice(words) for _ in range(8)) + "1" for _ in range(300)]
    caught = lambda values: sum(any(x[0] == "random" for x in secrets.find_spans(f"see {v} there")) for v in values) / len(values)
    assert caught(keys) > 0.8
    assert caught(names) < 0.02


def test_keys_are_found_among_many_ordinary_strings():
    rng = random.Random(4)
    words = ["user", "account", "page", "index", "handler", "version", "request", "table", "daily", "report"]
    paths = ["/".join(rng.choice(words) for _ in range(6)) + f"/{rng.randint(1, 99)}" for _ in range(400)]
    for length, least in ((40, 0.85), (32, 0.7)):
        caught = 0
        for _ in range(60):
            key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(length))
            text = " ".join([*paths[:200], key, *paths[200:]])
            found = [text[a:b] for _, a, b in secrets.find_spans(text)]
            assert set(found) <= {key}
            caught += found == [key]
        assert caught / 60 >= least


def test_random_keys_of_each_encoding():
    rng = random.Random(6)
    alphabets = {"hex": "0123456789ABCDEF", "base32": string.ascii_uppercase + "234567", "base36": string.ascii_lowercase + string.digits, "base64": string.ascii_letters + string.digits + "+/"}
    for name, alphabet in alphabets.items():
        keys = ["".join(rng.choice(alphabet) for _ in range(40)) for _ in range(400)]
        assert sum(secrets.encoding_of(key) == name for key in keys) >= 390
        found = [[text[a:b] for kind, a, b in secrets.find_spans(text) if kind == "random"] == [key] for key in keys for text in [f"see {key} there"]]
        assert sum(found) >= 0.9 * len(keys)


def test_ordinary_strings_of_each_encoding_are_left_alone():
    rng = random.Random(7)
    words = ["user", "account", "page", "index", "handler", "version", "request", "table", "daily", "report"]
    some = lambda: "".join(rng.choice(words) for _ in range(5)) + str(rng.randint(2, 7))
    for values in ([some().encode().hex().upper() for _ in range(300)], [some().upper() for _ in range(300)], [some() for _ in range(300)], [str(rng.getrandbits(90)) for _ in range(300)], [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(300)]):
        assert sum(x[0] == "random" for v in values for x in secrets.find_spans(f"see {v} there")) <= 6


def test_random_values_of_settings_and_parameters():
    key = "q7RzT0bXw2LkV9sJdY4mGh1NcPf8UeA3oKi5ZxBv"
    for before, value, after in (("AWS_SECRET_ACCESS_KEY=", key, "\n"), ("client_key=", key, ""), ("see https://files.example/a?sig=", key, "&page=2"), ("KEY=", key + "==", "")):
        text = before + value + after
        assert [text[a:b] for kind, a, b in secrets.find_spans(text) if kind == "random"] == [value]


def test_documents(documents, texts, no_documents):
    for find, name, module in ((personal_data.find_personal_data, "personal_data", personal_data), (secrets.find_secrets, "secrets", secrets)):
        found = find(documents)
        assert found.columns == [*documents.columns, name]
        assert all([tuple(s) for s in x[name]] == module.find_spans(x.text or "") for x in found.collect())
        assert found.count() == len(texts)
        assert find(no_documents).collect() == []

"""Plain Python answers that the operators are compared with."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(rows, width):
    texts = [WORD.findall(text or "") for _, text in rows]
    times = Counter(tuple(w[i : i + width]) for w in texts for i in range(len(w) - width + 1))
    out = []
    for words in texts:
        gone = set()
        for i in range(len(words) - width + 1):
            if times[tuple(words[i : i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def repeated_strings(rows, width):
    least = {}
    rank = lambda doc_id: -(2**63) if doc_id is None else doc_id
    data = [(rank(doc_id), (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in data:
        for i in range(len(text) - width + 1):
            key = text[i : i + width]
            least[key] = min(doc_id, least.get(key, doc_id))
    out = []
    for doc_id, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if least[text[i : i + width]] < doc_id:
                gone[i : i + width] = b"\x01" * width
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        out.append((kept, len(text), sum(gone), len(re.findall(b"\x01+", bytes(gone)))))
    return out

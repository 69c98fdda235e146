"""Plain versions of the removal rules, for small corpora."""

import re


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def removed_by_passages(docs, n):
    """docs: (doc_id, text). Per row, the flags of the words that go."""
    first = {}
    for doc_id, text in docs:
        w = words(text)
        for i in range(len(w) - n + 1):
            key = tuple(w[i : i + n])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        w = words(text)
        gone = [False] * len(w)
        for i in range(len(w) - n + 1):
            if first[tuple(w[i : i + n])] < doc_id:
                gone[i : i + n] = [True] * n
        out.append(gone)
    return out


def removed_by_strings(docs, n):
    """docs: (doc_id, text). Per row, the flags of the UTF-8 bytes that go."""
    first = {}
    for doc_id, text in docs:
        b = (text or "").encode()
        for i in range(len(b) - n + 1):
            key = b[i : i + n]
            first[key] = min(first.get(key, (doc_id, i)), (doc_id, i))
    out = []
    for doc_id, text in docs:
        b = (text or "").encode()
        gone = [False] * len(b)
        for i in range(len(b) - n + 1):
            if first[b[i : i + n]] < (doc_id, i):
                gone[i : i + n] = [True] * n
        out.append(gone)
    return out


def corpus(rng, n_docs=60, shared=6):
    """Invented texts: copies, passages moved between texts, edits, odd white space, repeated ids."""
    vocabulary = [f"w{k}" for k in range(400)] + ["é", "日本", "x" * 90, " ", "a b"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(8, 90))] for _ in range(shared)]
    docs = []
    for k in range(n_docs):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += [rng.choice(vocabulary) for _ in range(rng.randint(0, 40))]
            part = list(rng.choice(passages))
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = "edit"
            text += part[rng.randint(0, 3) :]
        docs.append((k, rng.choice([" ", "\n", " \t "]).join(text)))
    docs += [(100, docs[3][1]), (101, docs[3][1]), (7, docs[7][1]), (102, None), (103, ""), (104, "one"), (105, "ab " * 300)]
    rng.shuffle(docs)
    return docs

import re

from tilecast.llm.license_texts import TEMPLATES
from tilecast.llm.licenses import license_notices


def grams_of(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return list(zip(words, words[1:]))


KNOWN = [(name, grams_of(text)) for name, text in TEMPLATES]


def brute(text):
    """license and score of each notice, from every place where a text shares any bigram with a wording."""
    grams, spans = grams_of(text or ""), set()
    for name, known in KNOWN:
        wanted = set(known)
        if len(wanted & set(grams)) < len(wanted) * 0.6:
            continue
        for begin in {i - known.index(g) for i, g in enumerate(grams) if g in wanted}:
            cuts = []
            for slack in (0, len(known) // 2 + 1):
                near = range(max(begin - slack, 0), min(begin + len(known) + slack, len(grams)))
                if at := [i for i in near if grams[i] in wanted]:
                    span = set(grams[at[0]:at[-1] + 1])
                    score = 2 * len(span & wanted) / (len(span) + len(wanted))
                    cuts.append((-score, -len(span & wanted), at[0], at[-1] + 2))
            if cuts and min(cuts)[0] <= -0.8:
                less, more, start, end = min(cuts)
                spans.add((start, end, more, less, name))
    groups, reach = [], -1
    for s in sorted(spans):
        if s[0] >= reach:
            groups.append([])
        groups[-1].append(s[2:])
        reach = max(reach, s[1])
    return [(min(g)[2], round(-min(g)[1], 9)) for g in groups]


def test_matches_brute_force(spark, data_dir):
    filler = "The committee met on Tuesday to look at the budget, and nobody spoke of licences. " * 40
    rows = [(t, k, "x") for k, (_, t) in enumerate(TEMPLATES)]
    rows += [(f"{filler}\n{t}\n{filler}{t.upper()} {filler}", 200 + k, "within longer text") for k, (_, t) in enumerate(TEMPLATES)]
    rows += [
        ("Some words.\n  LICENSED under the   apache license -- version 2.0\nmore", 100, ""), (None, 101, ""), ("", 102, ""),
        ("This work is licensed under the GNU\nGeneral Public License, version 3.", 103, ""), ("licensed " * 4000, 104, ""),
        ("Released under the MIT License.", None, ""), ("Released under the MIT License.", None, ""), ("under the license", 105, ""),
        ("Released under under under the MIT License.", 106, ""), ("\n\n\n", 107, ""), ("word", 108, ""), ("Released under the MIT License. " * 3000, 109, ""),
    ]
    real = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text", "doc_id", "source")
    rows += [(r.text, r.doc_id + 1000, r.source) for r in real.collect()]
    frame = spark.createDataFrame(rows, "text string, doc_id long, license string")
    got = [(r.doc_id, r.license, round(r.score, 9)) for r in license_notices(frame).collect()]
    want = [(i, *m) for t, i, _ in rows for m in brute(t)]
    assert sorted(got, key=str) == sorted(want, key=str)
    for k, (name, _) in enumerate(TEMPLATES):
        assert [r[1] for r in got if r[0] == 200 + k] == [name] * 2
    assert sum(r[0] == 109 for r in got) == 3000


def test_says_where_a_notice_is(spark):
    text = "(c) 2020 Somebody.\nYou may use it: released\nunder the MIT-License! Have fun."
    assert [tuple(r) for r in license_notices(spark.createDataFrame([(7, text)], "doc_id long, text string")).collect()] == [
        (7, 7, 5, "MIT", 1.0, "released under the mit license")
    ]


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0

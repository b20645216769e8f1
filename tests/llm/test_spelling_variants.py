"""Near words and forms of words made up here, against comparing every two words."""

import random

import pytest

from workledger.llm import spelling_variants
from workledger.llm.spelling_variants import near_words, word_counts
from workledger.llm.spelling_variants import spelling_variants as grouped


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    draw = random.Random(5)
    made = {"".join(draw.choice("entaozé") for _ in range(draw.randrange(1, 7))) for _ in range(700)}
    long = "z" * 3000
    return {w: draw.choice([1, 2, 3, 5, 40]) for w in sorted(made | {"", long, long + "e", long[1:] + "n", "漢字かな", "漢字かに"})}


@pytest.mark.parametrize("slice_rows", [20, 20_000])
def test_near_words_and_forms(spark, monkeypatch, words, slice_rows):
    monkeypatch.setattr(spelling_variants, "SLICE_ROWS", slice_rows)
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    near = {w: {v for v in words if one_edit(w, v)} for w in words}
    pairs = near_words(table).collect()
    assert sorted((r.word, r.near) for r in pairs) == sorted((w, v) for w in words for v in near[w])
    forms = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best is not None and words[best] >= 2 * words[w] else None
    for row in grouped(table).collect():
        root = row.word
        while forms[root] is not None:
            root = forms[root]
        assert (row.form, row.root, row.n_near) == (forms[row.word], root, len(near[row.word]))
        assert (row.n, row.form_n) == (words[row.word], words.get(row.form))


def test_words_of_odd_texts(spark):
    texts = ["Maßstab MASSSTAB maßstab", "maßstab,four x-ray ÉCOLE", None, "", "école école École Straße÷Straße", "maßstab"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string")
    assert {r.word: r.n for r in word_counts(docs).collect()} == {"maßstab": 4}
    assert word_counts(docs.limit(0)).count() == 0 and grouped(word_counts(docs.limit(0))).count() == 0

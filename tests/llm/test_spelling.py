"""Spelling variants against a comparison of every two words, on words made up for the tests."""
import random

from paddock.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(words, factor=spelling.FACTOR):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: best[w] if w in best and words[best[w]] >= factor * words[w] else None for w in words}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_words(seed):
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 11))) for _ in range(400)} | {"x" * n for n in (7, 8, 9, 30_000, 30_001)}
    for word in list(words):
        i = rng.randrange(len(word))
        words |= {word[:i] + "z" + word[i:], word[:i] + "z" + word[i + 1:]}
    return {w: rng.choice([2, 3, 40, 500, 7000]) for w in words if len(w) >= 7}


def rows_of(df):
    return {tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()}


def test_variants_equal_all_comparisons(spark):
    words = made_up_words(1)
    df = spark.createDataFrame(list(words.items()), "word STRING, n LONG").repartition(5)
    assert rows_of(spelling.spelling_variants(df)) == expected(words)


def test_long_lists_are_split_without_loss(spark):
    words = made_up_words(2)
    df = spark.createDataFrame(list(words.items()), "word STRING, n LONG")
    found = {r.word: r.n_near for r in spelling.near_words(df, list_words=10).collect()}
    assert found == {w: n for w, _, _, _, n, _ in expected(words) if n}


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Éléphant éléphant ÉLÉPHANT", "letters-Letters, 1letters2", "short short", "once: anumber"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text STRING, word STRING")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("letters", 3)}
    assert {tuple(r) for r in spelling.count_words(docs, least_count=1).collect()} == {
        ("letters", 3), ("Éléphant", 1), ("éléphant", 1), ("ÉlÉphant", 1), ("anumber", 1)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word STRING, n LONG")).collect() == []

"""Cutting repeated passages, against a comparison of all windows, on texts made up for the tests."""
import random

import pytest

from paddock.llm import repeats


def texts_around_one_gram(seed: int = 3) -> list[str | None]:
    """Many different texts around one passage, some of which share more of it, and a periodic one."""
    rng = random.Random(seed)
    passage = "".join(rng.choices("abcdefgh ", k=160))
    noise = lambda n: "".join(rng.choices("ijklmnopqé", k=n))
    cut = [(rng.randint(0, 60), rng.randint(90, 160)) for _ in range(150)]
    return [None, "", "z" * 700, *(noise(rng.randint(0, 200)) + passage[a:b] + noise(rng.randint(0, 200)) for a, b in cut), "y" + "z" * 300]


@pytest.mark.parametrize("group_bytes", [0, 2000, repeats.GROUP_BYTES])
def test_a_common_gram_in_many_texts(spark, group_bytes):
    texts = texts_around_one_gram()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING").repartition(6)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, group_bytes=group_bytes).collect()}
    data = [(t or "").encode() for t in texts]
    for i, spans in enumerate(repeats.removed_by_brute_force(data)):
        bounds = [0, *(x for span in spans for x in span), len(data[i])]
        kept = b"".join(data[i][a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        assert (found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(data[i]) - len(kept), len(spans), kept)
    assert sum(r.n_spans > 0 for r in found.values()) > 20

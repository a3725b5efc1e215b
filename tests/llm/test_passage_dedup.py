import re
from hashlib import sha256

import numpy as np
import pytest

from martwright.llm import passage_dedup
from martwright.llm.repeats import Repeated
from tests.llm.corpus import documents, family_corpus


def brute_force(texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    kept = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        kept[i] = (len(own), len(gone), [w for k, w in enumerate(own) if k not in gone])
    return kept


def found(df):
    return {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_removes_what_a_direct_count_removes(spark, seed):
    texts = family_corpus(seed)
    assert found(passage_dedup.remove_passages(documents(spark, texts), sketch_bits=17)) == brute_force(texts)


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    full = Repeated(np.full((2 << 17) // 8, 255, np.uint8), 17, 2)
    monkeypatch.setattr(passage_dedup, "find_repeated", lambda *args, **kwargs: full)
    texts = family_corpus(3)
    assert found(passage_dedup.remove_passages(documents(spark, texts))) == brute_force(texts)


def test_untouched_texts_null_ids_and_clashing_columns(spark):
    text = "a  b\n" + " ".join(str(i) for i in range(20))
    rows = [(1, text, "x", 5), (2, text + " z", "y", 6), (None, text, "z", 7), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, copy string, n_words int")
    out = {r.copy: r for r in passage_dedup.remove_passages(docs, sketch_bits=17).collect()}
    assert out["x"].text == text and out["z"].text == text and out[None].text is None
    assert (out["y"].text, out["y"].n_words, out["y"].n_removed) == ("z", 23, 22)
    assert passage_dedup.remove_passages(documents(spark, [])).collect() == []


def test_texts_that_share_an_id_lose_only_their_own_passages(spark):
    def words(name, count):
        return " ".join(f"{name}{i}" for i in range(count))

    first, alone, short = words("a", 20), words("b", 20), words("c", 15)
    rows = [(1, first), (2, first), (2, alone), (3, f"{words('d', 30)} {first}"), (3, short), (3, alone)]
    out = passage_dedup.remove_passages(documents(spark, rows), sketch_bits=17).collect()
    expected = [(1, first, 0), (2, "", 20), (2, alone, 0), (3, words("d", 30), 20), (3, short, 0), (3, "", 20)]
    assert sorted((r.doc_id, r.text, r.n_removed) for r in out) == sorted(expected)


def test_the_report_digests_kept_words_without_a_second_python_step(spark, workdir):
    texts = {1: None, 2: " ", 3: "\ta  b c\r\n", 4: " ".join(f"w{i}" for i in range(20)), 5: "x " + " ".join(f"w{i}" for i in range(20)) + "\x0by\x1fz"}
    documents(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    report = passage_dedup.passage_report(spark, workdir)
    expected = {i: (words, gone, sha256(" ".join(kept).encode()).hexdigest()) for i, (words, gone, kept) in brute_force(texts).items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in report.collect()} == expected
    assert report._jdf.queryExecution().analyzed().toString().partition("Join")[0].count("MapInArrow") == 1

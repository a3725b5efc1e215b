from tokenizers import Tokenizer

from martwright.llm import token_counts
from martwright.llm.word_tokens import read_tokenizer
from tests.llm.corpus import documents, family_corpus


def test_counts_equal_the_library_and_are_cached(spark, workdir):
    definition, cache = read_tokenizer(), f"{workdir}/cache"
    library = Tokenizer.from_str(definition)
    texts = family_corpus()

    def expect(rows):
        return {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows.items()}

    def count(rows):
        return {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(spark, rows), definition, cache).collect()}

    assert count(texts) == expect(texts)
    distinct = len({t or "" for t in texts.values()})
    assert token_counts.read_cache(spark, cache).count() == distinct
    more = dict(list(texts.items())[:5]) | {9001: "a new text", 9002: "a new text"}
    assert count(more) == expect(more)
    assert token_counts.read_cache(spark, cache).count() == distinct + 1
    assert count({}) == {}


def test_another_tokenizer_does_not_use_the_counts(spark, workdir):
    definition, cache = read_tokenizer(), f"{workdir}/cache"
    docs = documents(spark, {1: "one two"})
    for version in (definition, definition + "\n"):
        assert token_counts.count_tokens(docs, version, cache).first().n_tokens == 2
    assert token_counts.read_cache(spark, cache).count() == 2

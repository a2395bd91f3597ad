import hashlib
import unicodedata

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logweave.llm.periodic_runs import find_periodic_runs, periodic_runs
from logweave.llm.queries import document_token_counts, periodic_run_report
from logweave.llm.token_counts import SPLIT, TokenCounter, _tokenizer, byte_level_tokenizer, count_tokens, whole_tokens


@pytest.fixture(scope="module")
def tokenizer():
    import os
    return byte_level_tokenizer(os.environ["TOKENIZER_DIR"])


def runs_by_definition(words):
    """Every stretch, tried from the definition."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end - start >= max(6, 4 * period) and not smaller:
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@given(st.lists(st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 9)), max_size=8))
def test_runs_equal_the_definition(parts):
    words = [c.encode() for text, times in parts for c in text * times]
    assert periodic_runs(words) == runs_by_definition(words)


@given(st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), max_size=60))
def test_runs_of_random_words_equal_the_definition(words):
    assert periodic_runs(words) == runs_by_definition(words)


def test_long_runs_and_many_splits_take_few_steps():
    assert periodic_runs([b"same"] * 300_000) == [(0, 300_000, 1)]
    block = [b"w%d" % i for i in range(500)]
    assert periodic_runs([b"x"] + block * 100 + [b"y"]) == [(1, 50_000, 500)]
    # made up: taking out the rarest word makes the next one rare, one word at a time
    chain = [b"c%d" % i for n in range(30_000) for i in (n, n + 1, n, n + 1)]
    assert periodic_runs(chain) == []


def test_run_report_of_odd_documents(spark, documents, odd_documents, no_documents):
    rows = {r.doc_id: r for r in periodic_run_report(documents(
        (1, "go " * 6 + "\n a b a b a b a b c"), (2, None), (3, "x y z"), (4, "a b a b a b a b - go go go go go go go go"))
    ).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 0, 6, 1, 6000)
    assert rows[1].runs_sha256 == sha("0,6,1\n6,8,2\n") and rows[1].collapsed_sha256 == sha("go a b c")
    assert (rows[4].start, rows[4].period, rows[4].exponent_milli) == (9, 1, 8000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2].runs_sha256 == rows[2].collapsed_sha256 == sha("")
    assert rows[3].collapsed_sha256 == sha("x y z")
    found = find_periodic_runs(odd_documents)
    assert found.count() == odd_documents.count() and set(found.columns) == {*odd_documents.columns, "periodic"}
    assert [r.periodic.collapsed for r in found.where("doc_id = 5").collect()] == ["some words again"]
    assert find_periodic_runs(no_documents).count() == 0


def test_token_counts_equal_the_tokenizer(spark, documents, odd_documents, no_documents, tokenizer):
    texts = ["", "plain words, it's 123 o'clock!", "  two   spaces\n\n\nlines \t", "<|endoftext|> x<|endoftext|>!<|endoftext",
             "!<|endoftext|>", "naïve Ünïcödé 漢字 🙂‍↔️", "a  b\x1c\x1db\x85", "newer \U000323b0\U00010940 letters",
             "'S's''ll '’ll", "x" * 5_000, "\x00\x00 \x01"]
    model = _tokenizer(tokenizer)
    expected = {i: len(model.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    counted = count_tokens(documents(*enumerate(texts), (-1, None)), tokenizer)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == expected | {-1: 0}
    assert count_tokens(odd_documents, tokenizer).count() == odd_documents.count()
    assert count_tokens(no_documents, tokenizer).count() == 0


def test_token_counts_of_all_documents_equal_the_tokenizer(spark, sf, tokenizer):
    model = _tokenizer(tokenizer)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    codes = model.encode_batch(list(texts.values()), add_special_tokens=False)
    expected = {i: (len(t.encode()), len(c.ids), len(c.ids) > 512) for (i, t), c in zip(texts.items(), codes, strict=True)}
    assert {r.doc_id: tuple(r)[1:] for r in document_token_counts(spark, sf).collect()} == expected


def test_texts_are_cut_as_the_tokenizer_cuts_them(tokenizer):
    cut = _tokenizer(tokenizer).pre_tokenizer.pre_tokenize_str
    known = [c for c in map(chr, range(0x110000)) if unicodedata.category(c) not in ("Cn", "Cs")]
    for at in range(0, len(known), 5_000):
        text = "".join(f"a{c}a1{c}1!{c}! {c} " for c in known[at:at + 5_000])
        assert [span for _, span in cut(text)] == [m.span() for m in SPLIT.finditer(text)]


def test_only_strings_that_encode_alone_are_whole_tokens(tokenizer):
    model, whole = _tokenizer(tokenizer), whole_tokens(tokenizer)
    assert len(whole) > 49_000 and " the" in whole and "<|endoftext|>" not in whole
    counter = TokenCounter(model, whole, limit=len(whole) + 2)
    for texts in ([" the", "thethethe"], ["zzqj qqzzj", "vvkq"], [""], []):
        assert counter.count(texts) == [len(model.encode(t).ids) for t in texts]
    with pytest.raises(ValueError):
        count_tokens(None, tokenizer.replace('"add_prefix_space": false', '"add_prefix_space": true')
                     .replace('"add_prefix_space":false', '"add_prefix_space":true'))

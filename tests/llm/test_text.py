import hashlib
import os
import random
import re
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from logweave.llm.chat_windows import escape, format_conversations, read_back, unescape
from logweave.llm.piece_segmentation import PieceModel, decode_pieces, encode_pieces
from logweave.llm.quality_ledger import POLICIES, ablations, add_ledger, passes, rule_mask
from logweave.llm.site_quality import features_of, learn_weights, repetition, score_documents, site_shares


def _all_scores(model, text):
    """Scores of every segmentation, by trying all."""
    done = {0: [0.0]}
    for end in range(1, len(text) + 1):
        done[end] = [s + score for start, _, score in model.edges(text, end) for s in done[start]]
    return sorted(done[len(text)], reverse=True)


def test_segmentations_are_the_best_ones_and_decode_exactly(model):
    pieces, rng = PieceModel(model), random.Random(4)
    texts = ["the cat", "é ß\tx", "a  b\n", "\n    if x:", "     ", "▁ literal", "漢字"] + [
        "".join(rng.choices("ab the\n", k=9)) for _ in range(30)]
    for text, code in zip(texts, pieces.encode(texts, 5).to_pylist(), strict=True):
        expected = _all_scores(pieces, f" {text}")[:5]
        assert [round(s - e, 6) for s, e in zip([code["score"], *(a["score"] for a in code["alternatives"])],
                                                expected, strict=True)] == [0] * len(expected)
        for alternative in [{"changes": []}, *code["alternatives"]]:
            ids = list(code["pieces"])
            for change in reversed(alternative["changes"]):
                ids[change["start"]:change["end"]] = change["pieces"]
            assert pieces.decode(ids) == text


def test_every_piece_of_the_model_can_be_used(model):
    known, pieces = sentencepiece.SentencePieceProcessor(model_proto=model), PieceModel(model)
    assert set(pieces.pieces) == {known.id_to_piece(i).replace("▁", " ") for i in range(known.get_piece_size())
                                  if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i))}
    code = pieces.encode(["if x:\n" + " " * 16 + "y"], 1).to_pylist()[0]
    assert [i for i in code["pieces"] if known.id_to_piece(i).startswith("▁▁")]


def test_pieces_of_odd_rows(odd_documents, no_documents, model):
    coded = encode_pieces(odd_documents, model)
    wrong = coded.where(decode_pieces("code.pieces", model) != F.coalesce("text", F.lit("")))
    assert wrong.count() == 0 and coded.where("text is null and size(code.pieces) = 0").count() == 2
    assert encode_pieces(no_documents, model).count() == 0


def test_ledger_equals_counting(documents, odd_documents, no_documents):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a ", "b ", "Cd ", "\n", "\t", "#x ", " ", "é "], k=rng.randrange(90)))
             for _ in range(60)]
    for row in add_ledger(documents(*enumerate(texts))).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in row.text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert row.ledger.asDict() | {"failures": 0} == {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": row.text.count("#"),
            "n_capitals": row.text.count("C"), "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(covered), "failures": 0}
    assert add_ledger(odd_documents).where(passes(POLICIES["basic"])).count() == 0
    assert add_ledger(no_documents).count() == 0


def test_ablations_equal_applying_smaller_policies(spark):
    policy = ("few_words", "symbols", "capitals")
    masks = [random.Random(i).randrange(64) for i in range(200)]
    ledgers = spark.createDataFrame([((m,),) for m in masks], "ledger struct<failures: long>")
    for row in ablations(ledgers, policy).collect():
        rest = rule_mask(tuple(r for r in policy if r != row.rule))
        bit = rule_mask((row.rule,))
        assert row.kept_without == sum(not m & rest for m in masks)
        assert (row.failed, row.failed_alone) == (sum(m & bit > 0 for m in masks),
                                                  sum(m & bit > 0 and not m & rest for m in masks))


def test_conversations_read_back_exactly(spark):
    # made-up turns, some with the control strings of chat templates
    rng = random.Random(6)
    words = ["</s>", "[INST]", "<|end|>", "\\", "<\\|", "<<SYS>>", "hello", "ünd", "\n", " ", "<|text|>"]
    turns = [(c, t, "system" if not t and c % 2 else rng.choice(["user", "assistant"]),
              "".join(rng.choices(words, k=rng.randrange(30)))) for c in range(12) for t in range(rng.randrange(1, 30))]
    turns += [(50, 0, None, None), (50, 0, None, None), (None, 1, "assistant", "x"), (51, None, "assistant", "last")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(rows, max_tokens=60, history_tokens=20)
    assert windows.groupBy("conv_id").count().where("count > 3").count() > 0
    got = {r.conv_id: r for r in read_back(windows).collect()}
    assert got.keys() == {c for c, *_ in turns}
    for conv, row in got.items():
        own = sorted(((t or 0, r or "", x or "") for c, t, r, x in turns if c == conv), key=lambda x: x)
        text = "".join(f"{r}\n{x}\n" for _, r, x in own)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(text.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    systems = {c: x for c, t, r, x in turns if r == "system"}
    later = windows.where("window > 0").select("conv_id", unescape(F.col("text")).alias("text")).collect()
    assert all(w.text.startswith(f"<|turn|>system<|text|>{systems[w.conv_id]}") for w in later if w.conv_id in systems)
    assert format_conversations(rows.limit(0)).count() == 0
    raw = rows.select(escape(F.col("text")).alias("e"))
    assert raw.where(F.col("e").rlike(r"<\||</?s>|\[/?INST\]|<</?SYS>>")).count() == 0


def test_repetition_counts_wherever_it_stands():
    different, same = [f"w{i}x" for i in range(400)], ["again"] * 400
    for words in (different + same, same + different):
        assert "\x00repetition 3" in features_of(" ".join(words))
    assert repetition([b"a", b"b", b"a", b"a"]) == 0.5 and repetition([b"a"] * 3 + [b"b"] * 2, 4) == 0.5
    assert repetition([]) == 1 and repetition([b"%d" % i for i in range(1000)]) == 0


def test_sites_shrink_towards_their_hosts_and_bad_documents_are_found(spark, documents, odd_documents, no_documents):
    rng = random.Random(7)
    common = [f"word{i}" for i in range(80)]
    good = {i: i % 4 > 0 for i in range(600)}
    texts = [(i, " ".join(rng.choices(common, k=40) + ([] if g else ["awful", "spam"]))) for i, g in good.items()]
    labels = spark.createDataFrame([(i, g) for i, g in good.items() if i < 400] + [(None, True), (3, None)],
                                   "doc_id long, good boolean")
    docs = documents(*texts)
    weights = learn_weights(docs, labels)
    scored = score_documents(docs, weights, F.lit("host"), F.col("doc_id") % 3).where("doc_id >= 400").collect()
    assert sum((r.score > 0.5) == good[r.doc_id] for r in scored) >= 195
    assert learn_weights(no_documents, labels) == {}
    assert score_documents(no_documents, {}, F.lit("h"), F.lit("p")).count() == 0
    assert score_documents(odd_documents, weights, F.lit(None), F.lit(None)).where("score between 0 and 1").count() == 8

    sites = [(f"h{h}", f"p{p}", 0.9 if h % 2 else 0.3) for h in range(10) for p in range(3) for _ in range(1 + 60 * p)]
    shares = site_shares(spark.createDataFrame(sites, "host string, path string, text_score double")).collect()
    assert len(shares) == 30
    for row in shares:
        raw = 0.9 if int(row.host[1:]) % 2 else 0.3
        assert min(raw, row.all_share) <= row.host_share <= max(raw, row.all_share)
        assert min(raw, row.host_share) - 1e-9 <= row.path_share <= max(raw, row.host_share) + 1e-9


def test_pipeline_keeps_clean_documents_once(spark, sf, data_dir):
    documents = spark.read.parquet(os.path.join(sf, "documents.parquet"))
    for name, stage in STAGES[:-1]:
        assert stage(spark, documents, sf).columns == documents.columns, name
    done = run(spark, sf)
    ids = [r.doc_id for r in done.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) > 600
    assert run(spark, os.path.join(data_dir, "odd")).count() > 600


def test_different_texts_that_share_an_id_stay(spark, documents):
    """Made-up rows: one id with two texts and a repeated row."""
    texts = [" ".join(f"{word}{i}" for i in range(80)) for word in ("first", "second")]
    kept = dict(STAGES)["near duplicates"](spark, documents((1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0])), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, texts[0]), (1, texts[1])]

import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.llm.contamination import SEEDS, SeedIndex, mark_contamination, words_of
from logweave.llm.format_automata import FormatAutomaton
from logweave.llm.licence_scan import LicenceScanner, SuffixAutomaton, scan_licences
from logweave.llm.licence_templates import PHRASES, TEMPLATES
from logweave.llm.pseudonyms import KeyedPermutation, Pseudonymiser, iban_digits, luhn_digit, pseudonymise
from logweave.llm.secret_scan import (SecretScanner, find_secrets, labelled_strings, learn_formats, pattern_matches,
                                      redacted)


def test_seeds_find_passages_with_substituted_words():
    item = [b"w%d" % i for i in range(24)]
    index = SeedIndex([(7, item)], SEEDS, 10, 0.8)
    for place in range(24):
        for other in range(place):
            text = list(item)
            text[place] = text[other] = b"changed"
            found = list(index.overlaps([b"before"] * 3 + text + [b"after"]))
            assert len(found) == 1 and found[0]["equal"] == 22 and found[0]["item_id"] == 7
    assert not list(index.overlaps(item[:9]))
    assert not list(index.overlaps(item[::-1]))


def test_seeds_find_the_shortest_passages_with_any_two_words_substituted():
    item = [b"w%d" % i for i in range(10)]
    index = SeedIndex([(7, item)], SEEDS, 10, 0.8)
    for place in range(10):
        for other in range(place):
            text = [b"changed" if i in (place, other) else w for i, w in enumerate(item)]
            assert [o["equal"] for o in index.overlaps(text)] == [8]


def test_contamination_is_the_same_in_blocks_and_ignores_odd_rows(spark, documents, odd_documents, no_documents):
    items = [(i, " ".join(f"item{i}word{k}" for k in range(15))) for i in range(6)]
    benchmark = spark.createDataFrame([*items, (9, None), (None, "")], "item_id long, text string")
    docs = documents((1, f"Before, {items[2][1].upper()}. After"), (2, items[5][1] + "\n" + items[0][1]),
                     (3, " ".join(items[1][1].split()[:5])))
    for block_words in (10, 1_000_000):
        marked = mark_contamination(docs, benchmark, block_words=block_words)
        assert {r.doc_id: sorted((o.item_id, o.start, o.end) for o in r.overlaps) for r in marked.collect()} == {
            1: [(2, 1, 16)], 2: [(0, 15, 30), (5, 0, 15)], 3: []}
        assert sorted(marked.columns) == sorted(docs.columns)
        # one block's index at a time
        assert marked._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert mark_contamination(odd_documents, benchmark).where("size(overlaps) > 0").count() == 0
    assert mark_contamination(no_documents, benchmark.limit(0)).count() == 0
    assert words_of("A-b c,D") == [b"a", b"b", b"c", b"d"]


@given(st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_equal_substring_search(sequences, text):
    automaton = SuffixAutomaton([[ord(c) for c in s] for s in sequences])
    for end, (length, state) in enumerate(automaton.statistics([ord(c) for c in text]), 1):
        runs = [n for n in range(end + 1) if any(text[end - n:end] in s for s in sequences)]
        assert length == max(runs)
        if length:
            run = text[end - length:end]
            assert automaton.ends[state] == {i: s.find(run) + length for i, s in enumerate(sequences) if run in s}


def test_licences(documents, odd_documents, no_documents):
    scanner = LicenceScanner(TEMPLATES, PHRASES, 4, 0.6)
    notice = TEMPLATES["mit"][0].split()
    edited = " ".join([*notice[:40], "some", "other", "words", *notice[43:]])
    found = scanner.scan(f"intro words {edited} end".lower().encode().translate(
        bytes.maketrans(b"\"(),.:-/", b"        ")).split())
    assert [(s["label"], s["start"]) for s in found["spans"]] == [("mit", 2)] and found["spans"][0]["coverage"] > 0.9
    docs = documents((1, "The GNU General\nPublic-License and the MIT license."), (2, "permit licence, cc, by"))
    places = {r.doc_id: [(p.label, p.start, p.end) for p in r.licences.places] for r in scan_licences(docs).collect()}
    assert places == {1: [("gpl", 1, 5), ("mit", 7, 9)], 2: [("cc-by", 2, 4)]}
    assert scan_licences(odd_documents).where("size(licences.places) + size(licences.spans) > 0").count() == 0
    assert scan_licences(no_documents).count() == 0


def test_patterns_are_leftmost_and_long_enough():
    # made-up credentials
    text = "Token: \"abcdef123456\" password=token = x api-key=q AKIAABCDEFGHIJKLMN 0123456789abcdef01"
    assert [(m[2], text[m[0]:m[1]]) for m in pattern_matches(text)] == [
        ("assign", "Token: \"abcdef123456"), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef01")]
    assert not pattern_matches("paſſword=abcdef1234567 AKIA123")


def test_formats_are_learnt_and_held_out_strings_recognised(spark, documents, odd_documents, no_documents):
    # made-up credentials of one format: "tk" and groups of digits
    tokens = [f"tk-{n * 7919 % 90000 + 10000}-{n * 104729 % 90000 + 10000}" for n in range(400)]
    ordinary = [a + b + c for a in ("under", "inter", "counter", "over") for b in ("stand", "nation", "act", "work")
                for c in ("ability", "alisation", "fulness", "ing")]
    labelled = spark.createDataFrame(
        [("token", t) for t in tokens[:300]] + [("ordinary", w) for w in ordinary] + [(None, "x"), ("token", None)],
        "kind string, value string")
    formats = learn_formats(labelled)
    assert len(formats["token"].next) < 60
    text = " ".join(f"{w} {t}" for w, t in zip(ordinary * 7, tokens[300:], strict=False))
    docs = find_secrets(documents((1, text)), formats, min_log_odds=5.0)
    row = docs.select("text", "secrets", redacted("text", "secrets").alias("struck")).first()
    found = [row.text[s.start:s.end] for s in row.secrets if s.kind == "token-like"]
    assert len(found) >= 90 and set(found) <= set(tokens)
    assert row.struck == re.sub("|".join(map(re.escape, found)), "[SECRET]", text)
    assert find_secrets(odd_documents, formats).where("size(secrets) > 0").count() == 0
    # one credential in many documents: a sample of two wouldn't have it
    rare = documents(*((i, f"plain words of document number{i}") for i in range(300)), (300, "token = abcdefghijkl-1"))
    assert [r.value for r in labelled_strings(rare, 2).where("kind = 'assign'").collect()] == ["abcdefghijkl-1"]
    assert learn_formats(labelled_strings(no_documents)) == {}
    assert find_secrets(no_documents, {}).count() == 0


def test_credentials_are_found_inside_words():
    # made-up credentials of one format: "tk" and two groups of digits
    tokens = [f"tk{n * 7919 % 90000 + 10000}x{n * 104729 % 90000 + 10000}" for n in range(300)]
    ordinary = [f"{a}/{b}.{c}" for a in ("under", "inter", "counter") for b in ("standing", "national", "working")
                for c in ("html", "example", "page=one")]
    scanner = SecretScanner({"token": FormatAutomaton(tokens), "ordinary": FormatAutomaton(ordinary, 1.0)}, 5.0)
    one, two = tokens[0], tokens[1]
    for text, expected in ((f"It is {one}.", [one]), (f"MY_NAME={one}", [one]), (f"https://a.example/b?sig={one}&c", [one]),
                           (f"files/{one}/of/{two}...", [one, two]), (f"_{one}_", [one]), (one, [one]),
                           ("under/standing.html", []), ("=" * 50_000 + one, [one])):
        assert [text[s["start"]:s["end"]] for s in scanner.scan(text, scanner.scorer())] == expected


def test_automaton_probabilities_sum_to_one():
    automaton = FormatAutomaton(["ab", "aab", "b", "aaab"] * 5)
    mass = [1.0]
    for state in range(len(automaton.next)):
        total = automaton.ended[state] + sum(automaton.taken[state].values())
        mass.append(automaton.ended[state] / total + sum(n / total for n in automaton.taken[state].values()))
    assert all(abs(m - 1) < 1e-9 for m in mass)
    assert automaton.log_likelihood("ac") == float("-inf")


@given(st.integers(2, 5000), st.binary(max_size=8))
def test_permutations_are_reversible_and_leave_nothing_in_place(size, key):
    permutation = KeyedPermutation(key, "test", size)
    for number in {0, 1, size // 2, size - 1}:
        moved = permutation(number)
        assert 0 <= moved < size and moved != number and permutation.invert(moved) == number


def test_pseudonyms_keep_format_and_link_equal_values(documents, odd_documents, no_documents):
    # made-up personal data
    card = "411111111111111" + luhn_digit("411111111111111")
    text = f"{card} a.b1@example.org +1 (212) 555-0199 2001-02-28 10.0.0.255 {card}; 1234567890123456 999.1.1.1"
    new = Pseudonymiser(b"key").apply(text)["text"].split(" ")
    old = text.split(" ")
    assert new[0] != card and luhn_digit(new[0][:-1]) == new[0][-1] and new[-3] == new[0] + ";"
    assert all(re.sub(r"\d+", "0", re.sub("[a-z]", "a", a)) == re.sub(r"\d+", "0", re.sub("[a-z]", "a", b))
               for a, b in zip(old, new, strict=True))
    assert new[-2:] == old[-2:] and not set(new[:7]) & set(old[:7]) - {"+1"}
    twice = pseudonymise(documents((1, text), (2, f"x {card}")), "key").orderBy("doc_id").collect()
    assert twice[1].pseudonymised.text == f"x {new[0]}"
    kept = pseudonymise(odd_documents, "key").where(~F.col("pseudonymised.text").eqNullSafe(F.col("text")))
    assert kept.count() == 0 and pseudonymise(no_documents, "key").count() == 0


def test_equal_values_share_a_pseudonym_in_every_spelling():
    # made-up personal data
    names = Pseudonymiser(b"key")

    def digits(value):
        new = names.apply(value)["text"]
        assert new != value
        return re.sub(r"\D", "", new)

    numbers = {digits(v)[-10:] for v in ("+1 415-555-0134", "+14155550134", "(415) 555-0134", "1-415-555-0134")}
    assert len(numbers) == 1
    assert digits("+44 20 7946 0018") == digits("+442079460018") == digits("+44 (20) 7946-0018")
    for day in ("28", "03"):
        year_first, day_first = digits(f"2001-02-{day}"), digits(f"{day}.02.2001")
        assert year_first == day_first[4:] + day_first[2:4] + day_first[:2]
    month_first = digits("02/28/2001")
    assert digits("2001-02-28") == month_first[4:] + month_first[:4]


def test_many_values_in_one_text_take_linear_time():
    # made-up addresses; comparing each with all others would take hours
    text = " ".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(100_000))
    assert len(Pseudonymiser(b"key").apply(text)["replaced"]) == 100_000


def test_national_phones_grouped_cards_and_ibans_are_replaced():
    # made-up personal data
    names = Pseudonymiser(b"key")
    for kind, value in (
            ("national phone", "(415) 555-0134"), ("national phone", "415-555-0134"), ("national phone", "415.555.0134"),
            ("national phone", "1-415-555-0134"), ("national phone", "415 555 0134"), ("national phone", "030 1234567"),
            ("national phone", "(020) 7946 0958"), ("national phone", "06 12 34 56 78"), ("card", "3782 822463 10005"),
            ("card", "3782-822463-10005"), ("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB82WEST12345698765432"),
            ("iban", "AT61 1904 3002 3457 3201")):
        found = names.apply(f"Use {value} NOW, or {value}.")
        assert [(r["kind"], r["start"], r["end"]) for r in found["replaced"]] == [
            (kind, 4, 4 + len(value)), (kind, 13 + len(value), 13 + 2 * len(value))]
        new = found["text"][4:4 + len(value)]
        assert new != value and re.sub(r"\d", "0", re.sub("[A-Z]", "A", new)) == re.sub(
            r"\d", "0", re.sub("[A-Z]", "A", value)) and found["text"] == f"Use {new} NOW, or {new}."
        plain = re.sub(r"\W", "", new)
        assert kind != "card" or luhn_digit(plain[:-1]) == plain[-1]
        assert kind != "iban" or iban_digits(plain[:2], plain[4:]) == plain[2:4]
    for text in ("DE88 3704 0044 0532 0130 00", "3782 822463 10006", "200 300 4000 500", "02139-1234", "115-555-0134",
                 "ISBN 978-0-306-40615-7", "3.415.555.0134"):
        assert names.apply(text) == {"text": text, "replaced": []}

"""Operators on texts against plain Python versions. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from nightledger.llm import decontamination, quality_model, quality_rules, repeated_text, simhash, token_files

ODD = [None, "", "  \n ", "one", "a b", "one two three four five six seven eight nine ten", "é ñ ß", "w " * 3000]


def words(rng, n, pool=400):
    return " ".join(f"{chr(97 + w % 26)}{w}" for w in (rng.randrange(pool) for _ in range(n)))


def collected(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_measures_match_plain_python(documents):
    rng = random.Random(1)
    texts = ODD + [words(rng, 60, 6) for _ in range(5)] + ["same line here\n" * 4 + words(rng, 30), "a | b | c | d\n" + words(rng, 40), "x y z v w " * 7]
    got = collected(quality_rules.judge_documents(documents(texts)))
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[j : j + 5]) for j in range(len(found) - 4)]
        count = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert expected == tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), text
        assert got[i].base_failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))


def test_cleaning_removes_lines_and_then_documents(documents):
    prose = "A plain sentence with a good number of ordinary words in it, as people write."
    docs = documents([f"home | news | shop | help\n{prose}", "home | news | shop | help | more | even more | last one here | x", prose, None])
    cleaned = quality_rules.clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars, r["size"]) for r in cleaned.collect()} == {0: (prose, len(prose), 7), 2: (prose, len(prose), 7)}


def test_short_lines_of_dialogue_code_and_lists_stay(documents):
    kept = ["Why?", "Really?", '"Yes!"', "x = 1", "}", "• Milk", "Nobody had told them what would come next, so they waited."]
    failed = ["Buy now!!!", "Home | News | Shop", "*** $$$ ***"]
    text = "\n".join(kept[:3] + failed + kept[3:])
    assert collected(quality_rules.judge_documents(documents([text])))[0].clean_text == "\n".join(kept)


def test_leaks_are_those_with_enough_shingles(spark, documents):
    rng = random.Random(2)
    items = [words(rng, n, 5000) for n in (5, 9, 40, 120)] + ["Rather short item", "short", None, " ... "]
    partly = items[2].split()
    texts = [f"{words(rng, 800)} {item} {words(rng, 50)}" for item in items[:4]] + ODD
    texts += [" ".join(partly[:36]), " ".join(partly[:30]), items[1].upper().replace(" ", ", ")]
    texts += [f"A rather short, item {words(rng, 9)}", "rather short", "short item rather", "item"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    tokens = lambda t: re.findall(r"\w+", (t or "").lower())
    shingles = lambda t, n: {tuple(tokens(t)[i : i + n]) for i in range(len(tokens(t)) - n + 1)}
    expected = set()
    for i, item in enumerate(items):
        width = min(5, len(tokens(item)))
        if width:
            own = shingles(item, width)
            expected |= {(d, i) for d, t in enumerate(texts) if len(own & shingles(t, width)) >= 0.8 * len(own)}
    found = decontamination.find_leaks(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) == 10
    kept = decontamination.drop_leaking(documents(texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert decontamination.find_leaks(documents(texts), benchmark.limit(0)).count() == 0


def _components(prints, most):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= most:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


@pytest.mark.parametrize(("most", "trees"), [(2, None), (2, 1), (1, None)])
def test_fingerprints_link_as_in_brute_force(spark, most, trees, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(simhash, "PAIRED_SHARD", 8)  # so that both ways of comparing a shard are used
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(90):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    base = rng.getrandbits(64)
    prints += [base ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)]
    prints = [p - (1 << 64) if p >> 63 else p for p in set(prints)]
    docs = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    got = {r.fingerprint: r.component_id for r in simhash.near_duplicates(docs, "doc_id", "fingerprint", most, trees).collect()}
    expected = _components(prints, most)
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(expected[p], i)
    assert got == {p: first[expected[p]] for p in prints}


def test_one_document_of_each_group_stays(documents):
    texts = ["a b c d e f g", "A b c D e f g", None, "", "quite another text it is", "quite another text it is"]
    docs = documents(texts)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect())[0] == "" and kept.count() == 3
    groups = collected(simhash.fingerprint_groups(docs))
    assert [groups[i].component_id for i in range(6)] == [0, 0, 2, 2, 4, 4] and groups[2].fingerprint == "0" * 16
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_passages_as_in_brute_force(documents, keep_first):
    rng = random.Random(4)
    passage, long = words(rng, 200), words(rng, 900)
    texts = ODD + [passage + words(rng, 100), words(rng, 80) + passage, long, long, long[:2000] + " new words " + long[2000:], "ab" * 500, "x" * 400, "é" * 199]
    got = collected(repeated_text.remove_repeats(documents(texts), keep_first=keep_first))
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    if not keep_first:
        for i, d in enumerate(data):
            gone = {k for s in range(len(d) - 399) if count[d[s : s + 400]] > 1 for k in range(s, s + 400)}
            kept = bytes(b for k, b in enumerate(d) if k not in gone)
            assert (got[i].n_removed, bytes(got[i].kept)) == (len(gone), kept), texts[i]
    else:
        # One copy of everything stays: each passage that was there is still found once.
        left = [bytes(r.kept) for r in got.values()]
        assert sum(long.encode() == d for d in left) == 1 and sum(passage.encode()[:-1] in d for d in left) == 1


@pytest.mark.parametrize("keep_first", [True, False])
def test_a_passage_in_many_surroundings_is_no_task_of_its_own(documents, keep_first, monkeypatch):
    rng = random.Random(6)
    passage = words(rng, 150)
    texts = [f"{words(rng, 90, 10**6)} {passage} {words(rng, 90, 10**6)}" for _ in range(2500)]
    compare = repeated_text._compare

    def limited(batches, keep_first):
        sizes = Counter()

        def counted():
            for batch in batches:
                for segment in batch.to_pylist():
                    sizes[segment["anchor"]] += len(segment["bytes"])
                    assert sizes[segment["anchor"]] <= 1 << 20
                yield batch

        return compare(counted(), keep_first)

    monkeypatch.setattr(repeated_text, "_compare", limited)
    got = collected(repeated_text.remove_repeats(documents(texts), keep_first=keep_first))
    whole = [i for i, text in enumerate(texts) if bytes(got[i].kept) == text.encode()]
    assert len(whole) == keep_first
    assert all(passage not in bytes(r.kept).decode() for i, r in got.items() if i not in whole)
    # Some of 2500 surroundings also share their nearest letters.
    assert all(len(passage) <= r.n_removed <= len(passage) + 40 and r.n_spans == 1 for i, r in got.items() if i not in whole)


@pytest.mark.parametrize("keep_first", [True, False])
def test_sorted_suffixes_give_what_comparing_gives(documents, keep_first, monkeypatch):
    rng = random.Random(7)
    passage, long = words(rng, 200), words(rng, 900)
    texts = [*ODD, *[words(rng, 20) + passage + words(rng, 50) for _ in range(9)], long, long[:2000] + " new words " + long[2000:], "ab" * 500, "x" * 900, "x" * 700 + "y"]
    removed = lambda: {i: (r.n_removed, r.n_spans, bytes(r.kept)) for i, r in collected(repeated_text.remove_repeats(documents(texts), keep_first=keep_first)).items()}
    compared = removed()
    monkeypatch.setattr(repeated_text, "ANCHOR_LIMIT", 0)
    assert removed() == compared


def test_token_files_round_trip(spark, documents, tokenizer, tmp_path):
    texts = ODD + ["It's <|endoftext|> 12 don't ΣΑΣ x\x1cy", "third 'sea ́a"]
    token_files.write_token_files(documents(texts), str(tmp_path / "ids"), tokenizer, end_id=2)
    got = collected(token_files.read_token_files(spark.read.parquet(str(tmp_path / "ids"))))
    encoder, start = Tokenizer.from_file(tokenizer), 0
    for i, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids) == (start, len(ids), ids)
        start += len(ids)


def test_quality_model_predicts_held_out_documents(spark, documents):
    rng = random.Random(5)
    texts = [words(rng, 50) if i % 2 else words(rng, 50).replace(" ", "### ") for i in range(600)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(601, None)], "doc_id long, quality int")
    got = collected(quality_model.score_quality(documents(texts), labels))
    held = [i for i in range(600) if got[i].held_out]
    assert len(got) == len(texts) and 80 < len(held) < 160
    assert np.mean([got[i].predicted == i % 2 for i in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())
    assert quality_model.score_quality(documents(texts), labels.limit(0)).where("score <> 0.5").count() == 0


def test_top_word_is_the_most_frequent_one_wherever_it_stands():
    measured = dict(zip(quality_model.FEATURES, quality_model.features_of("buy buy buy a b c d e f g"), strict=True))
    assert measured["top_word"] == 0.3


def test_word_encoder_agrees_with_the_tokenizer_while_it_forgets_words(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 40)
    rng = random.Random(5)
    marks = ["it's. a.b x...y 1.5% don't,'s", "€. a€. é. ẖ! À?", "a#b##c <|endoftext|>. a<|endoftext|>b!?", "a . b .c"]
    texts = [t or "" for t in ODD] + marks + [words(rng, 30, 60) + "." for _ in range(20)]
    plain = Tokenizer.from_file(tokenizer)
    encoder = token_files.WordEncoder(tokenizer)
    for at in range(0, len(texts), 3):
        part = texts[at : at + 3]
        expected = [np.array(plain.encode(t, add_special_tokens=False).ids + [2], "<u4").tobytes() for t in part]
        assert encoder.encode([t.encode() for t in part], b"\2\0\0\0") == expected


def test_other_tokenizers_encode_whole_texts(tokenizer):
    path = tokenizer.replace("word_bpe_49k", "byte_bpe_50k")  # keeps blanks and capitals
    encoder, plain = token_files.WordEncoder(path), Tokenizer.from_file(path)
    texts = ["Hello  World | x\n\n y", "", "a  | b|c", "İ ǄA."]
    assert not encoder.by_word
    assert encoder.encode([t.encode() for t in texts], b"") == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_suffixes_are_ranked_by_their_bytes():
    rng = random.Random(9)
    data = bytes(rng.choices(b"ab", k=900)) + b"b" * 500 + bytes(rng.choices(b"ab\xff\0", k=300)) + b"b" * 450
    strings = [data[i : i + repeated_text.MIN_BYTES] for i in range(len(data) - repeated_text.MIN_BYTES + 1)]
    places = {string: place for place, string in enumerate(sorted(set(strings)))}
    assert repeated_text._ranks(np.frombuffer(data, np.uint8)).tolist() == [places[string] for string in strings]

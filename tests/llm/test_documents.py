"""Operators over documents, each against a plain-Python reading of its rules on small made-up rows."""

import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from loopsense.llm import decontamination, near_duplicates, quality, range_coder, surrogates, token_blocks, token_counts, toxicity
from loopsense.llm.words import SPACED, scan

# Made-up texts: blanks, control characters, special tokens, repeats and a long one.
TEXTS = [
    None, "", " \t\n", "one", "Hello,  World! It's 3.5 km…", "a<|endoftext|>b", "É.è Σας naïve x y", "a\x1cb \x00 c", "don't 'RE stop're",
    "the quick brown fox jumps over the lazy dog and runs away from it " * 40, "x" * 5000, "the quick brown fox jumps over the lazy dog today",
]
SCHEMA = "doc_id long, text string, source string, n string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture
def docs(spark):
    rows = [(i * 3 % 37, t, f"s{i % 3}", "same") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (99, TEXTS[9], None, "copy")], SCHEMA).repartition(3)


@pytest.fixture
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_are_those_of_a_plain_split():
    words = scan(pa.array(TEXTS), SPACED)
    found = [[words.text(i) for i in range(a, b)] for a, b in zip(words.row_bounds[:-1], words.row_bounds[1:])]
    assert found == [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in TEXTS]


@pytest.mark.parametrize("n", [0, 1, 300, 70_000, 256 * 1024 + 1])
def test_range_coder_round_trip_and_entry_points(n):
    symbols = np.random.default_rng(n).zipf(1.4, n).clip(max=999).astype(np.uint32)
    table = range_coder.Table.build(range_coder.shares_from_counts(np.bincount(symbols, minlength=1000)))
    block = range_coder.encode(symbols, table)
    assert (range_coder.decode(block, table) == symbols).all()
    if n:
        last = range_coder.decode_stretch(block, len(block.checksums) - 1, table)
        assert (last == symbols[-len(last) :]).all()


def test_token_blocks_match_the_tokenizer(spark, docs, tokenizer_file, scratch):
    folder = f"{scratch}/blocks"
    token_blocks.write_token_blocks(docs, folder, tokenizer_file, block_tokens=64)
    found = {r["doc_id"]: r for r in token_blocks.read_token_blocks(spark, folder).collect()}
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        got = found[row["doc_id"]]
        assert (got["start"], got["n_tokens"], zlib.crc32(got["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_blocks_of_an_empty_table(spark, docs, tokenizer_file, scratch):
    token_blocks.write_token_blocks(docs.limit(0), f"{scratch}/none", tokenizer_file)
    assert token_blocks.read_token_blocks(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("max_pass_words", [500_000, 2])
def test_benchmark_passages_match_brute_force(spark, docs, max_pass_words):
    items = [(1, TEXTS[11]), (2, "lazy dog"), (2, "lazy dog"), (3, None), (4, "one"), (None, "fox"), (5, "not there"), (6, "FOX jumps, over the lazy dog and runs away from it the quick")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) if item is not None else []
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(item)
    found = decontamination.find_benchmark_passages(docs, benchmark, max_pass_words=max_pass_words).collect()
    assert len(found) == len(TEXTS) + 1
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in found:
        words, hit, held = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[row["doc_id"]])), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    held |= owners
        assert (row["n_words"], {w for s in row["spans"] for w in range(s["first"], s["last"])}, row["item_ids"]) == (len(words), hit, sorted(held))
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {r["doc_id"] for r in found if not r["spans"]}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups_by_brute_force(rows):
    """(doc_id, set size, smallest id of the group, kept) from comparing all pairs."""
    sets = {doc_id: _shingles(text) for doc_id, text in rows}
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b]) if a < b else 0
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = top(a), top(b)
                group[max(x, y)] = min(x, y)
    return {(d, len(s), top(d), top(d) == d) for d, s in sets.items()}


def test_near_duplicates_match_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    # Made up: copies of one text with more and more words changed, a chain, short texts and blanks.
    texts = [" ".join(f"x{k}" if i < k else w for i, w in enumerate(base)) for k in range(0, 30, 2)]
    texts += [" ".join(base).upper(), "a b c", "A  b c", "a b", None, "", " "]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == _groups_by_brute_force(rows)
    assert len(found) == len(rows)


@pytest.mark.parametrize("block", [1024, 16])
def test_large_group_of_near_copies_with_outliers(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", block)
    rng = np.random.default_rng(8)
    base = [f"w{i}" for i in range(150)]
    # Made up: 300 copies of one text with 0 to 16 words changed; the far ones stay below the similarity, some in pairs of their own.
    rows = []
    for i in range(300):
        words = list(base)
        for k in rng.choice(150, rng.integers(0, 17), replace=False):
            words[k] = f"v{rng.integers(1000)}"
        rows.append((i * 7 % 307, " ".join(words)))
        if i % 40 == 0:
            rows.append((1000 + i, " ".join([*words[:-1], "other"])))
    want = _groups_by_brute_force(rows)
    found = {tuple(r) for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert 20 < sum(kept for *_, kept in want) < 200
    assert found == want


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (None, text, "c"), (3, None, "d"), (3, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, band string")  # a column name that the operator uses itself
    kept = near_duplicates.remove_near_duplicates(docs)
    assert sorted(r["band"] for r in kept.collect()) == ["a", "a", "c", "d", "d"] and kept.columns == ["doc_id", "text", "band"]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_token_counts_match_a_unigram_tokenizer(docs):
    pieces = token_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = token_counts.fit_scores(docs, pieces)
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    tokenizer = models.Unigram([*scores.items(), ("<unk>", -100.0)], len(scores), False)
    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.count_tokens(docs, scores).collect()}
    compared = 0
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        assert found[row["doc_id"]][0] == len(words)
        # The other tokenizer counts characters that are no piece in its own way.
        if all(c in scores for word in words for c in word):
            assert found[row["doc_id"]][1] == sum(len(tokenizer.tokenize("▁" + w)) for w in words)
            compared += len(words) > 1
    assert compared >= 4


def _segmentations(word, scores):
    """Every way to cut a word into pieces, with its log probability."""
    if not word:
        return [((), 0.0)]
    return [((word[:k], *rest), scores[word[:k]] + score) for k in range(1, len(word) + 1) if word[:k] in scores for rest, score in _segmentations(word[k:], scores)]


def test_expected_pieces_match_all_segmentations():
    rng = np.random.default_rng(8)
    pieces = ["a", "b", "c", "ab", "bc", "abc", "ca", "aa", "cab"]
    scores = dict(zip(pieces, np.log(rng.dirichlet(np.ones(len(pieces)))).tolist()))
    words = sorted({"".join(rng.choice(list("abc"), rng.integers(1, 9))) for _ in range(60)})
    counted = [(w, int(rng.integers(1, 50))) for w in words]
    want, likelihood = dict.fromkeys(pieces, 0.0), 0.0
    for word, n in counted:
        ways = [(cut, math.exp(score)) for cut, score in _segmentations(word, scores)]
        total = sum(p for _, p in ways)
        likelihood += n * math.log(total)
        for cut, p in ways:
            for piece in cut:
                want[piece] += n * p / total
    found, found_likelihood = token_counts.PieceTrie(scores).expected(counted)
    assert found_likelihood == pytest.approx(likelihood) and dict(found) == pytest.approx(want)
    levels = token_counts.PieceLevels(words, scores)
    found, found_likelihood = levels.expected(np.array([n for _, n in counted]))
    assert found_likelihood == pytest.approx(likelihood) and dict(zip(pieces, found)) == pytest.approx(want)
    assert token_counts.PieceTrie(scores).counts(words) == levels.counts().tolist() == [len(max(_segmentations(w, scores), key=lambda way: way[1])[0]) for w in words]


def test_long_and_short_words_count_alike():
    rng = np.random.default_rng(9)
    scores = dict(zip(["a", "b", "ab", "ba", "bab", "aab", "é", "éa"], np.log(rng.dirichlet(np.ones(8))).tolist()))
    words = ["".join(rng.choice(list("ababé王😀"), rng.integers(0, 90))) for _ in range(300)]
    one_by_one = [token_counts.PieceTrie(scores).counts([w])[0] for w in words]
    assert token_counts.PieceLevels(words, scores).counts().tolist() == token_counts.count_pieces(words, scores).tolist() == one_by_one


def test_each_round_makes_the_texts_likelier(docs):
    pieces = [*"abcdefghijklmnopqrstuvwxyz▁", "▁the", "the", "he", "▁a", "nd", "ow", "▁dog", "day"]
    words = token_counts.distinct_words(docs)
    likelihoods = [token_counts._expected_pieces(words, token_counts.fit_scores(docs, pieces, rounds))[1] for rounds in range(4)]
    assert likelihoods == sorted(set(likelihoods))


def test_token_counts_of_an_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, None)], "n_words long, text string, other string")
    scores = token_counts.fit_scores(docs.limit(0), ["a", "▁", "▁a"])
    assert list(scores.values()) == pytest.approx([-math.log(3)] * 3) and token_counts.count_tokens(docs.limit(0), scores).count() == 0
    assert sorted(map(tuple, token_counts.count_tokens(docs, scores).collect()), key=str) == [("x", 2, 3), (None, 0, 0)]


def _labelled(spark, marked, plain, n=400):
    """Made-up documents of random words; one in four holds a marked word."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(n):
        words = [f"{a}{b}" for a, b in zip(rng.choice(plain, 40), rng.choice(plain, 40))]
        if i % 4 == 0:
            words[int(rng.integers(40))] = marked[i // 4 % len(marked)]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_and_disguised_texts(spark):
    # Made-up insults, plain in the labelled texts and disguised in the probes.
    rows = _labelled(spark, ["grumblor", "snotface"], ["ta", "ro", "min", "ble", "sof", "ace"])
    model = toxicity.fit(rows.select("doc_id", "text"), rows.where("doc_id % 5 != 0").select("doc_id", "toxic"))
    scored = toxicity.score(rows, model).where("doc_id % 5 = 0").collect()
    assert np.mean([(r["toxicity"] >= 0.5) == r["toxic"] for r in scored]) >= 0.95
    probes = spark.createDataFrame([(1, "taro gr.u.m.b.l.o.r minble"), (2, "taro sn0tf4ce minble"), (3, "taro minble"), (4, None), (5, "")], "doc_id long, text string")
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.score(probes, model).collect()}
    assert min(score[1], score[2]) > 0.5 > max(score[3], score[4], score[5])
    nothing = toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic").limit(0))
    assert {r["toxicity"] < 0.01 for r in toxicity.score(probes, nothing).collect()} == {True}


def test_toxicity_learns_from_all_labelled_documents(spark):
    # Made-up texts, all different, and a copy of each third one; one in three is marked toxic.
    docs = spark.range(15_000).selectExpr("id as doc_id", "concat_ws(' ', 'text', 'n' || id, 'of', 'many', 'm' || id) as text", "cast(id % 3 = 0 as int) as toxic")
    labelled = docs.unionByName(docs.where("doc_id % 3 = 1").withColumn("doc_id", F.col("doc_id") + 15_000))
    texts = toxicity.training_texts(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    assert dict(map(tuple, texts.groupBy("toxic").count().collect())) == {1: 5_000, 0: 10_000}
    short = spark.createDataFrame([(1, "vile", 1), (2, "mean", 1), (3, "Mean", 1), (4, None, 0), (5, "", 0)], "doc_id long, text string, toxic int")
    assert sorted(r["text"] or "" for r in toxicity.training_texts(short, short.select("doc_id", "toxic")).collect())[1:] in (["mean", "vile"], ["Mean", "vile"])


def test_insults_written_apart_are_split_into_words(spark):
    # Made-up texts; the probes hold disguised insults.
    plain = ["you are a good friend", "i see that you have a point", "the loss is a pass to us as well"]
    rows = [(i, f"{plain[i % 3]} {plain[i // 3 % 3]} {('loser', 'ass')[i // 4 % 2] if i % 4 == 0 else 'reader'} n{i}", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    toxic = ["you are a l o s e r", "y o u l o s e r", "I l 0 s e r!", "Y o u a r e a l o o o s e r.", "such an a s s", "such an a$$", "a £oser", "£ o s e r"]
    texts = [*toxic, "you are a good r e a d e r", "a b", "l o s", "e r", "5 a 5"]
    score = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), model).collect()
    assert [texts[r["doc_id"]] for r in score if r["toxicity"] > 0.5] == toxic


def test_quality_tells_repetition_from_prose(spark):
    rng = np.random.default_rng(3)
    syllables = ["ta", "ro", "min", "ble", "sof", "ace", "und", "er"]
    word = lambda: "".join(rng.choice(syllables, 3))
    # Made up: good texts of varied words, bad ones that repeat a word or scatter signs.
    rows = [(i, " ".join(word() for _ in range(80)) if i % 2 else (f"{word()} " * 80 if i % 4 else " ".join(f"{word()}***" for _ in range(80))), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(docs.select("doc_id", "text"), docs.where("doc_id % 5 != 0").select("doc_id", F.col("label").alias("quality")))
    scored = quality.score(docs, model).where("doc_id % 5 = 0").collect()
    assert np.mean([(r["quality"] >= 0.5) == r["label"] for r in scored]) >= 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["quality"] <= 1 for r in quality.score(odd, model).collect())


def test_surrogates_are_coherent_distinct_and_of_the_same_form(spark):
    # Made-up personal data; the card number passes the Luhn check.
    mail, phone, card = "ann.lee7@mail.example.com", "+1 (974) 555-3436", "4539 1488 0343 6467"
    texts = [f"Write to {mail} or {phone}.", f"{mail}; 10.20.30.40!", f"Paid with {card}.", "Mrs Anna Petrova met Mr Bo.", "nothing here 12", None, ""]
    rows = [*enumerate(texts), (0, texts[0])]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "test").collect()
    text = {r["doc_id"]: r["text"] for r in found}
    assert len(found) == len(rows) and [text[k] for k in (4, 5, 6)] == ["nothing here 12", None, ""]
    new_mail = re.fullmatch(r"Write to ([a-z]{3}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com) or \+1 \(\d{3}\) \d{3}-\d{4}\.", text[0])[1]
    assert new_mail != mail and text[1].startswith(f"{new_mail}; ") and phone not in text[0]
    digits = [int(d) for d in re.sub(r"\D", "", text[2])][::-1]
    assert card not in text[2] and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"Mrs [A-Z][a-z]{2}a [A-Z][a-z]{5}a met Mr [A-Z]o\.", text[3]) and "Petrova" not in text[3]


def test_surrogates_are_the_same_for_all_spellings_of_an_entity(spark):
    # Made-up personal data.
    texts = [
        "Mr John Smith came. Smith left, SMITH's hat stayed; Smithers did not.", "Mr. Smith and Mrs Smith", "Smith without a title",
        "Ann.Lee@Mail.example.com ann.lee@mail.example.com", "+1 (974) 555-3436 or +19745553436", "4539 1488 0343 6467 or 4539148803436467",
    ]
    found = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "test").collect()
    text = {r["doc_id"]: r["text"] for r in found}
    first, last = re.match(r"Mr (\w+) (\w+) came", text[0]).groups()
    assert (first, last) != ("John", "Smith") and last != "Smith"
    assert text[0] == f"Mr {first} {last} came. {last} left, {last.upper()}'s hat stayed; Smithers did not."
    assert text[1] == f"Mr. {last} and Mrs {last}" and text[2] == texts[2]
    one, other = text[3].split()
    assert one.lower() == other != "ann.lee@mail.example.com" and one[0].isupper()
    for k in (4, 5):
        one, other = text[k].split(" or ")
        assert re.sub(r"[^+\d]", "", one) == other != texts[k].split(" or ")[1] and re.sub(r"\d", "", one) == re.sub(r"\d", "", texts[k].split(" or ")[0])


def test_surrogates_of_all_scripts_and_of_crowded_forms(spark):
    # Made-up personal data: more short addresses than their form has surrogates, and one without any letter to change.
    short = [f"{a}@{b}.com" for a in "aeiou" for b in "aeiou"]
    others = ["王伟@例子.com", "-@-.com", "Mr Νίκος Παππάς", "Mr Łukasz Żak"]
    rows = [(i, t, "x", 0) for i, t in enumerate([*short, *others])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, attempts string, n_entities int")  # two names that the operator uses itself
    found = surrogates.replace_personal_data(docs, "test").collect()
    text = {r["doc_id"]: r["text"] for r in found}
    new = [text[i] for i in range(len(rows))]
    assert len(set(new)) == len(rows) and not set(new) & {r[1] for r in rows} and {r["attempts"] for r in found} == {"x"}
    assert all(re.fullmatch(r"[a-u]+@[aeiou]\.com", t) for t in new[: len(short)])
    han, bare, greek, latin = new[len(short) :]
    assert re.fullmatch(r"[\u4e00-\u9fa5]{2}@[\u4e00-\u9fa5]{2}\.com", han) and re.fullmatch(r"-[a-p]+@-\.com", bare)
    assert re.fullmatch(r"Mr [Α-Ω][ά-ώ]{3}ς [Α-Ω][ά-ώ]{4}ς", greek) and not {"Νίκος", "Παππάς"} & set(greek.split())
    assert not {"Łukasz", "Żak"} & set(latin.split()) and not set("łŁżŻ") & set(latin)
    assert surrogates.replace_personal_data(docs.limit(0), "test").count() == 0

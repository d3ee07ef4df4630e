"""Document operators on small made-up texts, with odd rows, against plain Python versions."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricfold.llm import language, line_templates, mixing, near_duplicates, packing, quality, secrets, toxicity

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, text_key string, size string, first string"
SPACE = r"[^\x20\x09-\x0D]+"


def docs_table(spark, texts, source="a"):
    """Texts with ids from 0 and further columns whose names the operators use inside."""
    rows = [(i, t, None, source, len(t or ""), "x", None, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, words, count):
    return " ".join(rng.choice(words, count))


ENGLISH = "the of and river stone walks under morning light with quiet hands over field near house".split()
GERMAN = "der die und fluss stein geht unter morgen licht mit stillen über feld haus nahe dem".split()


@pytest.fixture(scope="module")
def rng():
    return np.random.default_rng(5)


@pytest.fixture(scope="module")
def odd_texts(rng):
    long = sentence(rng, ENGLISH, 30_000)
    return [None, "", "   \n\t ", "one", "Two words", "12345 $$$ ###", long, long, sentence(rng, ENGLISH, 80), "é ü\n\n" + sentence(rng, GERMAN, 60)]


def test_language_held_out(spark, rng):
    rows = [(sentence(rng, w, 40), lang) for lang, w in (("en", ENGLISH), ("de", GERMAN)) for _ in range(30)]
    model = language.learn_languages(spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string"))
    assert model.languages == ("de", "en")
    fresh = [(sentence(rng, w, 25), lang) for lang, w in (("en", ENGLISH), ("de", GERMAN)) for _ in range(20)]
    got = spark.createDataFrame(fresh, "text string, lang string").select("lang", language.language_of(F.col("text"), model).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang"] and 0.5 < r["f"]["score"] <= 1 for r in got)


def test_language_filter_names_every_language_of_a_gram():
    grams = {f"l{i}": np.arange(i, i + 50, dtype=np.uint64) for i in range(70)}
    built = language.LanguageFilter.build(grams, 18)
    slots = [language._slots(np.array([49], np.uint64), f, 18) for f in language._HASHES]
    masks = built.cells[:, slots[0]] & built.cells[:, slots[1]]
    held = [name for i, name in enumerate(built.languages) if masks[i // 64, 0] >> np.uint64(i % 64) & np.uint64(1)]
    assert {f"l{i}" for i in range(50)} <= set(held) and len(held) < 60


def test_language_odd_rows(spark, odd_texts):
    docs = docs_table(spark, odd_texts)
    model = language.learn_languages(spark.createDataFrame([(odd_texts[8], "en"), (odd_texts[9], "de")], "text string, lang string"))
    got = {r[0]: r[1] for r in docs.select("doc_id", language.language_of(F.col("text"), model)["lang"]).collect()}
    assert [got[i] for i in (0, 1, 2, 5)] == ["und"] * 4 and got[6] == "en" and got[9] == "de"
    kept = language.known_language(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 6, 7, 8, 9}


def shingles(text, width):
    w = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()


def plain_groups(texts, width, percent):
    sets, root = [shingles(t, width) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_match_all_pairs(spark, rng, odd_texts, width, percent):
    base = [ENGLISH[i] for i in rng.integers(0, 16, 120)]
    near = []
    for changes in range(1, 40):  # copies with more and more words changed lie on both sides of the limit
        copy = list(base)
        for at in rng.integers(0, 120, changes // 4 + 1):
            copy[at] = f"w{rng.integers(0, 9)}"
        near.append(" ".join(copy[: 120 - changes % 7]))
    texts = [*odd_texts[:6], *odd_texts[8:], *near, near[3].upper(), near[3], *(sentence(rng, ENGLISH, n) for n in range(3, 12))]
    got = near_duplicates.near_duplicate_groups(docs_table(spark, texts), width=width, percent=percent)
    assert sorted(tuple(r)[:3] for r in got.collect()) == plain_groups(texts, width, percent)


def test_blocks_of_large_groups_lose_no_link(spark, rng, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 5)
    base = sentence(rng, ENGLISH, 200).split()
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 200, 4)]
    got = near_duplicates.near_duplicate_groups(docs_table(spark, texts), width=4, percent=85).collect()
    assert sorted(tuple(r)[:3] for r in got) == plain_groups(texts, 4, 85)


def test_large_families_are_compared_with_their_leader_first(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    word_sets = [range(100), *([*range(i), *range(i + 1, 100)] for i in range(0, 60, 2)), *(range(k, 100 + k) for k in range(5, 40, 5)), *(range(k, 100 + k) for k in range(60, 90, 10))]
    sets = spark.createDataFrame([(i, len(w), np.array(w, np.uint64).tobytes()) for i, w in enumerate(word_sets)], "set_key bigint, n_shingles bigint, shingles binary")
    family = sets.select(F.lit(0).cast("bigint").alias("leader"), "set_key")
    placed, compared = [], near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda rows, *how: placed.append(rows.count()) or compared(rows, *how))
    roots = near_duplicates.components(near_duplicates._links(family, sets, 85))
    got = {r["node"]: r["root"] for r in roots.collect()}
    want = list(range(len(word_sets)))
    for i, a in enumerate(map(set, word_sets)):
        for j, b in enumerate(map(set, word_sets[:i])):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((want[i], want[j]))
                want = [low if r == high else r for r in want]
    assert [got.get(i, i) for i in range(len(want))] == want and len(set(want)) > 1
    # Sets near the leader are placed once at first, and then once for each block of the rest.
    blocks = -(-len(word_sets) // 4)
    assert placed[0] == len(word_sets) - 1 + blocks and placed[1] < len(word_sets) * blocks // 2


def test_one_document_of_each_group_stays(spark, odd_texts):
    docs = docs_table(spark, odd_texts)
    docs = docs.union(docs)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {0: 2, 1: 2, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1, 8: 1, 9: 1}


def test_quality_counts(spark, rng, odd_texts):
    texts = [*odd_texts, "a b c a b c\nx\n \nx\na b c", "# % $\n" * 40, sentence(rng, ENGLISH, 60) + "\nline here\nline here"]
    model = quality.learn_lines(spark.createDataFrame([], "text string, quality int"))
    got = docs_table(spark, texts).select("doc_id", quality.quality(F.col("text"), model).alias("q")).select("doc_id", "q.*").orderBy("doc_id").collect()
    for text, row in zip(texts, got, strict=True):
        text = text or ""
        words, lines = re.findall(SPACE, text), [x for x in text.split("\n") if re.search(SPACE, x)]
        times = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for k in range(3)}
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]
        assert [row[c] for c in quality.COUNTS] == want
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (row["kept"] and row["base_failed"])


def test_viterbi_finds_the_best_path(rng):
    model = quality.LineModel(np.array([1.0]), np.array([[0.7, -0.6], [-0.4, 0.9]]))
    sizes = [0, 1, 5, 8, 3]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    lines = rng.normal(size=(bounds[-1], 1)) * 2
    labels = model.decode(lines, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        score = lambda path: sum(lines[a + i, 0] * y for i, y in enumerate(path)) + sum(model.moves[x, y] for x, y in zip(path, path[1:]))
        paths = [[n >> i & 1 for i in range(b - a)] for n in range(1 << (b - a))]
        assert np.isclose(score(labels[a:b].tolist()), max(map(score, paths)))


def test_quality_learns_junk_lines(spark, rng):
    good = [("\n".join(sentence(rng, ENGLISH, 12) for _ in range(8)), 1) for _ in range(40)]
    junk = [("\n".join(" | ".join(rng.choice(ENGLISH, 12)) for _ in range(8)), 0) for _ in range(40)]
    model = quality.learn_lines(spark.createDataFrame(good[:20] + junk[:20], "text string, quality int"))
    rows = spark.createDataFrame(good[20:] + junk[20:], "text string, quality int").select("quality", quality.quality(F.col("text"), model)["kept"]).collect()
    assert all(bool(r[0]) == r[1] for r in rows)


def test_quality_tells_lines_of_a_mixed_document_apart(spark, rng):
    good = [("\n".join(sentence(rng, ENGLISH, 12) for _ in range(int(rng.integers(4, 12)))), 1) for _ in range(60)]
    junk = [("\n".join(" ### ".join(rng.choice(ENGLISH, 12)) for _ in range(int(rng.integers(4, 12)))), 0) for _ in range(30)]
    # Bad documents may begin with a good line.
    junk = [(sentence(rng, ENGLISH, 12) + "\n" + text, 0) for text, _ in junk]
    model = quality.learn_lines(spark.createDataFrame(good + junk, "text string, quality int"))
    half = good[0][0] + "\n" + junk[0][0].split("\n", 1)[1]
    shares = spark.createDataFrame([(half,), (good[1][0],)], "text string").select(quality.quality(F.col("text"), model)["content_share"]).collect()
    own = len(good[0][0].split()) / len(half.split())  # the share of words in good lines
    assert abs(shares[0][0] - own) < 0.1 and shares[1][0] == 1


def test_lines_to_learn_from_lie_all_over_long_documents():
    assert quality._runs(50, 240).tolist() == list(range(50))
    picked = quality._runs(100_000, 240)
    assert len(picked) == 240 and picked.max() > 50_000 and (np.diff(picked.reshape(-1, quality.RUN)) == 1).all()


@pytest.mark.parametrize("copied", ["en", "de"])
def test_language_sample_is_not_swayed_by_copies(spark, rng, copied):
    """One text in thousands of copies neither crowds out its language nor the other one."""
    texts = {"en": ENGLISH, "de": GERMAN}
    one = sentence(rng, texts[copied], 40)
    rows = [(i, one, copied) for i in range(6000)] + [(9000 + i, sentence(rng, words, 40), lang) for lang, words in texts.items() for i in range(50)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert language.learn_languages(labelled, doc_id="doc_id").languages == ("de", "en")
    read = language.sampled(labelled, F.col("lang"), F.col("doc_id"), 1500).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in read}[copied] < 2000


def test_endless_white_space_is_encoded(spark):
    from tokenizers import Tokenizer

    ranks = packing.read_ranks()
    text = "a" + " " * 1_500_000 + "b"
    assert packing.token_encoder(ranks)(text).tolist() == Tokenizer.from_str(ranks.whole).encode(text, add_special_tokens=False).ids


def test_many_secrets_in_one_text(spark):
    text = "x é token = abcdef12 " * 1500 + "user: someone"
    found = secrets.find_secrets(docs_table(spark, [text])).first()
    want = [m.span() for m in re.finditer("token = abcdef12", text)]
    assert [(s["start"], s["end"]) for s in found["alone"]] == want
    assert [s["kind"] for s in found["spans"]][-1] == "identifier" and len(found["spans"]) == len(want) + 1


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packing_round_trip(spark, odd_texts, capacity):
    ranks = packing.read_ranks()
    encode = packing.load_tokenizer(ranks).encode_ordinary
    pieces = packing.pack(docs_table(spark, odd_texts), ranks, capacity=capacity).collect()
    for i, text in enumerate(odd_texts):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum((r["ids"] for r in own), []) == [*encode(text or ""), 0]
        assert all(r["length"] == capacity for r in own[1:])
    ends = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= capacity


def test_tokenizer_agrees_with_the_other_library(odd_texts):
    import os

    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = packing.load_tokenizer(packing.read_ranks())
    for text in [*filter(None, odd_texts[:6] + odd_texts[8:]), "<|endoftext|> it's  two\n\n  lines\t12", "日本語 🙂 naïve"]:
        assert own.encode(text, allowed_special="all") == other.encode(text, add_special_tokens=False).ids


def test_packing_keeps_added_tokens_whole(spark):
    ranks = packing.read_ranks()
    ids = packing.pack(docs_table(spark, ["one<|endoftext|>two"]), ranks).first()["ids"]
    assert ids.count(ranks.added["<|endoftext|>"]) == 1 and len(ids) == 4


def test_fullest_combination(rng):
    for _ in range(60):
        lengths = rng.integers(1, 40, 7).tolist()
        room = int(rng.integers(10, 90))
        chosen = packing.fullest(dict(Counter(lengths)), room)
        sums = [s for n in range(1 << 7) if (s := sum(x for i, x in enumerate(lengths) if n >> i & 1)) <= room]
        assert sum(chosen) == max(sums) and not Counter(chosen) - Counter(lengths)


def test_secrets_and_linked_parts(spark):
    # Every credential below is made up for this test.
    texts = [
        None, "", 'token = "abcdef123" and secret=short token: x',
        "AKIA" + "Z9" * 9 + " then " + "0123456789abcdef" * 2, "secret=token: abcdefgh",
        "é login=mara key aB3" + "dE5fG7" * 6 + " at https://db.example.org/x", "aB3" + "dE5fG7" * 6, "login=mara https://db.example.org/x",
    ]
    got = secrets.find_secrets(docs_table(spark, texts)).select("doc_id", secrets.listed(F.col("alone")), secrets.listed(F.col("spans"))).orderBy("doc_id").collect()
    alone = {r[0]: r[1] for r in got}
    assert alone[0] == alone[1] == alone[4] == alone[6] == alone[7] == "" and alone[2] == "assign:0:18" and alone[3] == "access:0:22,hex:28:60"
    spans = {r[0]: r[2] for r in got}
    assert [s.split(":")[0] for s in spans[5].split(",")] == ["identifier", "encoded", "endpoint"]
    assert spans[6] == spans[7] == ""


def test_mix_reaches_targets(spark, rng):
    rows = [(i, sentence(rng, ENGLISH, int(rng.integers(0, 200))), s) for i, s in enumerate(["b", "a", None, "c", "b", "b"] * 60)]
    rows += rows[:3] + [(1000, None, "d"), (None, "no id", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and {r["copies"] for r in got} <= {0, 1, 2, 3}
    total = sum(r["size"] for r in got)
    targets = {r["source"]: r["target"] for r in got}
    assert abs(sum(targets.values()) - total) < 1e-6 * total and targets["d"] == 0
    for source, target in targets.items():
        taken = sum(r["size"] * r["copies"] for r in got if r["source"] == source)
        assert abs(taken - target) <= max(100, 0.02 * target)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.take_mix(docs).count() == sum(r["copies"] for r in got)


def test_capped_targets_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 400), (None, 90)], "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1)).collect()}
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 8 , "c": 970 / 8, None: 270} if 970 * 5 / 8 <= 270 else {"a": 30, "b": 700 * 2 / 3, "c": 700 / 3, None: 270})


def test_boilerplate_lines(spark, rng):
    body = lambda: "\n".join(sentence(rng, ENGLISH, 15) for _ in range(4))
    pages = [f"{body()}\nPosted on {i} May by user{i}\nAll rights reserved.\nthis page was seen by {ENGLISH[i % 16]}{'x' * (i // 16)} in our forum today" for i in range(40)]
    copies = [body()] * 30
    docs = docs_table(spark, [*pages, *copies, None, "", "All rights reserved."])
    got = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert len(got) == 73
    for i, page in enumerate(pages):
        assert got[i]["text"] == "\n".join(page.split("\n")[:4]) and got[i]["dropped_lines"] == 3
    assert all(got[i]["text"] == copies[0] for i in range(40, 70))
    assert got[70]["text"] is None and got[71]["text"] == "" and got[72]["text"] == "All rights reserved."


@pytest.fixture(scope="module")
def many_words(rng):
    return ["".join(w) for w in rng.choice(list("abcdefghijklmnop"), (3000, 6))]


def lines_of(words, width=15):
    return "\n".join(" ".join(words[i : i + width]) for i in range(0, len(words), width))


@pytest.mark.parametrize("changed", [0.02, 0.05])
def test_edited_copies_keep_their_lines(spark, rng, many_words, changed):
    base = rng.choice(many_words, 240)
    copies = [lines_of(np.where(rng.random(240) < changed, rng.choice(many_words, 240), base)) for _ in range(3000)]
    assert line_templates.drop_recurring_lines(docs_table(spark, copies)).where("dropped_lines > 0").count() == 0


def test_passages_shared_by_unrelated_documents_are_dropped(spark, rng, many_words):
    own = [lines_of(rng.choice(many_words, 60)) for _ in range(240)]
    passages = [lines_of(rng.choice(many_words, 60)) for _ in range(12)]
    got = line_templates.drop_recurring_lines(docs_table(spark, [f"{text}\n{passages[i % 12]}" for i, text in enumerate(own)])).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate(own))


def test_short_lines_with_a_common_opening_stay(spark, rng, many_words):
    texts = [f"{lines_of(rng.choice(many_words, 60))}\nthen she said {many_words[i]}\nand they went {many_words[i]} {many_words[-i]}" for i in range(1, 40)]
    assert line_templates.drop_recurring_lines(docs_table(spark, texts)).where("dropped_lines > 0").count() == 0


def test_toxicity_held_out_misspelled_and_quoted(spark, rng):
    # A made-up insult stands for abusive words.
    insult = lambda: sentence(rng, ENGLISH, 20) + " " + rng.choice(["blorgface", "snarkwit"]) + " " + sentence(rng, ENGLISH, 20)
    rows = [(insult(), 1) for _ in range(60)] + [(sentence(rng, ENGLISH, 40), 0) for _ in range(200)] + [(None, 1), ("x", None)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [insult(), "you blorgfase over the river", sentence(rng, ENGLISH, 300), 'he said "blorgface" over the river', "", None]
    scores = [r[0] for r in docs_table(spark, texts).orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert scores[0] > 0.7 and scores[1] > 0.5 and max(scores[2:]) < 0.3


def test_toxicity_learns_every_marked_word(spark, rng, many_words):
    # Made-up insults stand for abusive words.
    insults = ["".join(w) for w in rng.choice(list("qrstuvwxyz"), (300, 6))]
    rows = [(" ".join(f"{w} {insult}" for w in rng.choice(many_words, 12)), 1) for insult in insults]
    rows += [(" ".join(rng.choice(many_words, 60)), 0) for _ in range(800)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert (model.matcher.match(pa.array(insults)) == 0).all()


def test_symbols_for_letters_and_ordinary_words(spark, rng):
    # Made-up insults stand for abusive words.
    matcher = toxicity.StemMatcher.build(["snarkwit\0", "blorg"])
    matcher = toxicity.replace(matcher, ordinary=frozenset(["bloog"]))
    texts = ["you sn*rkwit!", "a (bl@rgs), b", "river/snarkwit/stone", "snarkwit-blorg", "bloog over", "stone-river it's", "s**rkwit", "", None]
    starts, flat = toxicity._spoken(pa.array(texts), matcher)
    found = [flat.to_pylist()[a:b] for a, b in zip(starts[:-1], starts[1:])]
    assert found == [["you", "sn*rkwit"], ["a", "bl@rgs", "b"], ["river", "snarkwit", "stone"], ["snarkwit", "blorg"], ["bloog", "over"], ["stone", "river", "it", "s"], ["s", "rkwit"], [], []]
    assert [row[0] > 0 for row in toxicity._features(pa.array(texts), matcher)] == [True] * 4 + [False] * 5


def test_stem_matcher_allows_one_error():
    matcher = toxicity.StemMatcher.build(["monster\0", "grim\0", "foul"])
    words = ["monster", "monstr", "monstter", "mopster", "mobsters", "onster", "monsters", "grim", "grimy", "grin", "foulest", "fool", "", "nonster"]
    assert matcher.match(pa.array(words)).tolist() == [0, 1, 1, 1, 2, 1, 1, 0, 2, 2, 0, 2, 2, 1]
    assert toxicity.StemMatcher.build(["idiot"]).match(pa.array(["idiotic", "idjotic", "xdiots", "idot", "riot"])).tolist() == [0, 1, 1, 1, 2]


def test_empty_tables(spark):
    docs = docs_table(spark, [])
    labels = spark.createDataFrame([], "text string, toxic int, quality int, lang string")
    results = [
        docs.select(language.language_of(F.col("text"), language.learn_languages(labels))), language.known_language(docs, language.learn_languages(docs)),
        near_duplicates.without_near_duplicates(docs), docs.select(quality.quality(F.col("text"), quality.learn_lines(labels))),
        packing.pack(docs, packing.read_ranks()), secrets.find_secrets(docs), mixing.take_mix(docs), line_templates.drop_recurring_lines(docs),
        docs.select(toxicity.toxicity(F.col("text"), toxicity.learn_toxicity(labels))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_language_lookup_takes_little_memory_for_a_large_batch():
    model = language.LanguageFilter.build({"en": np.arange(1000, dtype=np.uint64), "de": np.arange(500, 1500, dtype=np.uint64)}, 12)
    texts = pa.array(["some words of a text " * 100] * 2000)
    tracemalloc.start()
    found = model.identify(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 2000 and len(set(map(str, found.to_pylist()))) == 1
    assert peak < 100e6

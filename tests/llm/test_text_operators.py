"""Operators on texts against plain-Python versions, over small rows made up for these tests."""

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wearspark.llm import chat_format, decontamination, language, mixing, near_duplicates, repeated_lines, sharding, token_counts, token_store

WORDS = "alpha beta gamma delta omega sigma kappa theta lambda epsilon zeta eta iota mu nu xi pi rho tau phi".split()
SCHEMA = "doc_id long, text string, lang string, source string, _matches int"


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(200, 1)
    near = base.split()
    near[20], near[120] = "changed", "other"
    return {
        1: base, 2: base.upper(), 3: " ".join(near), 4: prose(200, 2), 5: None, 6: "", 7: " \n\t ", 8: "one two", 9: "One  two",
        10: base + "\n" + prose(300, 3), 11: prose(20_000, 4), 12: "x" * 100_000, 13: "é ß 日本 don't <|endoftext|> 12", 14: "...",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    first = {i: min(j for j in sets if j == i or sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])) for i in sets}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), first[i], first[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_contamination_equals_brute_force(spark, docs, texts):
    items = {100: " ".join(texts[4].split()[30:60]), 101: "one two", 102: None, 103: "...", 104: prose(40, 99)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    want = {}
    for i, t in texts.items():
        w, hit, found = words(t), set(), set()
        for item, x in items.items():
            x = words(x)
            size = min(13, len(x))
            for window in {tuple(x[k : k + size]) for k in range(len(x) - size + 1)} if x else ():
                for k in (k for k in range(len(w) - size + 1) if tuple(w[k : k + size]) == window):
                    hit |= set(range(k, k + size))
                    found.add(item)
        want[i] = (len(w), len(hit), sorted(found))
    got = decontamination.with_matches(docs, benchmark, "m").select("doc_id", "m.*").collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got} == want
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.filter("_matches is null").count() == 0
    assert {r["doc_id"] for r in clean.collect()} == {i for i, (n, h, _) in want.items() if not (h and 20 * h >= n)}



def test_contamination_needs_one_python_worker_a_task(spark, monkeypatch):
    # Made-up passages: the second begins inside the first, so that their runs overlap.
    words = [f"w{i}" for i in range(40)]
    items = [" ".join(words[:20]), " ".join(words[10:30]), " ".join(words[34:])]
    docs = spark.createDataFrame([(1, "x " + " ".join(words)), (2, "nothing of it"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.with_matches(docs, benchmark, "m")
    for frame in (found, decontamination.remove_contaminated(docs, benchmark)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1, plan
    want = [(1, 41, 36, 30, [0, 1, 2]), (2, 3, 0, 0, []), (3, 0, 0, 0, [])]
    assert sorted(map(tuple, found.select("doc_id", "m.*").collect())) == want
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 50)
    parts = decontamination.with_matches(docs, benchmark, "m").select("doc_id", "m.*")
    assert sorted(map(tuple, parts.collect())) == want


def test_token_counts_equal_the_library(docs, texts):
    definition = token_store.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    got = {r["doc_id"]: r["n"] for r in token_counts.with_token_counts(docs, "n", definition).select("doc_id", "n").collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}


def test_token_store_round_trip(spark, docs, texts, tmp_path):
    definition = token_store.tokenizer_file("word_bpe_49k.json")
    library, path = Tokenizer.from_str(definition), str(tmp_path / "blocks")
    token_store.write_token_store(docs.union(docs.filter("doc_id = 3")), path, definition, 1)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    want, at = [], 0
    for i in sorted([*texts, 3]):
        want.append((i, at, len(ids[i]), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[i]))))
        at += len(ids[i])
    assert sorted(map(tuple, token_store.stored_documents(spark, path).collect())) == want
    found = {r["key"]: r["ids"] for r in token_store.look_up(spark, path, [3, 8, 4711]).collect()}
    assert found == {3: ids[3], 8: ids[8]}


def test_language_of_unseen_texts(spark):
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"]}
    rng = random.Random(5)
    rows = [(i, "".join(rng.choice([*parts[k], " "]) for _ in range(80)), k) for i in range(60) for k in parts]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = known.filter("doc_id >= 50").select("text", "lang").union(spark.createDataFrame([(None, "und"), ("12 !", "und"), ("", "und")], "text string, lang string"))
    found = language.with_language(asked, "found", language.train(known.filter("doc_id < 50"))).select(F.col("lang").alias("want"), "found.*").collect()
    assert all(r["want"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    # Neither letters that were never learnt nor letters at random are taken for a known language.
    rows = [("ka lo mi ka lo", 1), ("привет как дела", 2), ("qxzj wvyf pqgd xjqz", 3), ("12 !", 4), ("schungein ein", 5)]
    mixed = spark.createDataFrame(rows, "text string, language int")
    kept = language.keep_recognised(mixed, language.train(known))
    assert kept.columns == mixed.columns and {r["language"] for r in kept.collect()} == {1, 5}
    nothing = language.train(known.limit(0))
    assert {r[0] for r in language.with_language(asked, "found", nothing).select("found.lang").collect()} == {"und"}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(1, 50)), ["a", "b", "c", None][min(3, i % 7)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.choose_copies(docs, [1.0, 2.0, 3.0], mixing.word_count(docs["text"])).collect()
    by = {}
    for r in got:
        by[r["source_size"], r["target"]] = by.get((r["source_size"], r["target"]), 0) + r["copies"] * r["size"]
        assert 0 <= r["copies"] <= 3
    assert len(by) == 4 and sum(target for _, target in by) == pytest.approx(sum(r["size"] for r in got))
    assert all(abs(taken - target) <= 25 and target <= 3 * size + 1e-6 for (size, target), taken in by.items())
    assert mixing.mix_sources(docs, [1.0]).columns == docs.columns


def test_shards_are_even_and_gapless(docs, texts):
    got = sharding.place_in_shards(docs, 4).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
        t = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(t) + 16, zlib.crc32(t))
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4] and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_neighbours_on_the_curve_touch():
    cells = {sharding.hilbert_index([a, b, c]): (a, b, c) for a in range(16) for b in range(16) for c in range(16)}
    assert sorted(cells) == list(range(4096))
    assert all(sum(abs(x - y) for x, y in zip(cells[i], cells[i + 1], strict=True)) == 1 for i in range(4095))


def test_chats_read_back(spark):
    # Made-up turns; some hold control strings or look escaped already.
    said = ["</s>[INST] ok [/INST]", "<\\|im_end|>\n <|im_end|>\n", None, "", "[\\\\INST]<", "日本\n"]
    chats = {1: [("user", said[0]), ("assistant", said[0])], 2: [("assistant", said[1]), (None, said[4])], 3: [("user", said[5]), ("assistant", said[2]), ("user", said[3])]}
    rows = [(c, k, r, t) for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    out = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in out.select("*", chat_format.read_turns(out["formatted"]).alias("turns"), chat_format.learnt_text(out["segments"]).alias("learnt")).collect():
        want = [(role or "", text or "") for role, text in chats[r["conv_id"]]]
        assert [tuple(t) for t in r["turns"]] == want
        assert r["learnt"] == "".join(t for role, t in want if role == "assistant")
        assert r["valid"] == (r["conv_id"] == 1) and "[INST]" not in r["formatted"]


def test_repeated_lines_keep_the_first(spark):
    line = "The quick brown fox jumps over the lazy dog and then sleeps all day long in the warm sun"
    rows = [(1, f"{line}\n\nown words of this text alone\n"), (2, f"\n{line.upper()} "), (3, line.replace("lazy", "lazi") + "\nshort"), (4, None), (5, ""), (6, "short\nnothing like it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_lines"], r["repeated"]) for r in repeated_lines.repeated_lines(docs).collect()}
    assert got == {1: (4, []), 2: (2, [1]), 3: (2, [0]), 4: (0, []), 5: (1, []), 6: (2, [0])}


def test_repeated_lines_in_any_script(spark):
    # Made-up lines of random Cyrillic letters and digits, each also with a Latin list mark before it.
    rng = random.Random(9)
    lines = ["".join(rng.choice(letters) for _ in range(60)) for letters in ("бвгджзклмнпрстфхцчшщ", "0123456789") for _ in range(20)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(f"a) {line}" for line in lines))]
    got = {r["doc_id"]: r["repeated"] for r in repeated_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: list(range(40))}


def test_repeated_lines_with_a_common_phrase(spark):
    # Made-up lines: all begin alike, but only those that differ in their last letter are near copies.
    rng = random.Random(10)
    phrase = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(53))
    lines = [phrase + chr(0x4E00 + i) + "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7)) for i in range(150)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(f"{line}x" for line in lines))]
    got = {r["doc_id"]: r["repeated"] for r in repeated_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == [] and len(got[2]) == 150, (len(got[1]), len(got[2]))


def test_large_groups_that_are_nearly_similar_enough(spark):
    """Documents at about 70% to each other, of which some pairs reach 75%, in several blocks."""
    rng = random.Random(12)
    base, rows = prose(120, 8).split(), {}
    for i in range(700):
        words = list(base)
        for k in rng.sample(range(120), rng.choice([3, 4, 5])):
            words[k] = f"x{rng.randint(0, 9999)}"
        rows[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t) for i, t in rows.items()], "doc_id long, text string")
    sets = {i: {hash(tuple(t.split()[k : k + 5])) for k in range(116)} for i, t in rows.items()}
    first, left = {}, set(sets)
    while left:
        group, todo = set(), [min(left)]
        while todo:
            a = todo.pop()
            near = {b for b in left if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
            left, group, todo = left - near, group | near, todo + list(near)
        first |= {i: min(group) for i in group}
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()} == first
    assert len(set(first.values())) > 50

"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from emporia.llm import licensing, lines, merkle, mixing, passages, quality, sentences, simhash, tables, tokens, warc

ODD_TEXTS = [None, "", " \n\t ", "a", "Zé \U0001f600  x\x00y", "one two three " * 40, "word\n" * 30, "same text here", "same text here"]


def documents(spark, rows):
    """Documents with columns whose names clash with what operators add or use."""
    return spark.createDataFrame(
        [(i, text, source, 7, "x") for i, text, source in rows],
        "doc_id long, text string, source string, n_removed int, `row` string")


def prose(rng, words=60):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + rng.choice(["", "", "", ".", ".\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, f"s{i % 2}" if i % 3 else None) for i, text in enumerate(ODD_TEXTS)]
    return documents(spark, rows + [(None, "no id", "s0"), (3, "another text with an id in use", "s1"), rows[5], rows[5]])


# Mixing


def targets(sizes, weights, limit=3):
    """Share out the total by weight; what exceeds a limit goes to the others, again and again."""
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(limit * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        goal = {s: limit * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and goal[s] > limit * sizes[s]}
        if not over:
            return goal
        full |= over


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    names = ["a", "b", "B", "é", "z", None]
    rows = [(i, names[min(5, int(rng.expovariate(0.8)))], rng.randint(0, 30)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(["B", "a", "b", "z", "é", None])}
    got = mixing.mix_sources(docs, mixing.repeating_weights(docs)).collect()
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    expected = targets(sizes, weights)
    taken = Counter()
    for row in got:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(expected[row.source])
        assert row.taken <= 3 * row.size and (row.size == 0 or row.taken % row.size == 0)
        taken[row.source] += row.taken
    assert len(got) == len(rows)
    assert all(abs(taken[s] - expected[s]) <= 15 for s in sizes)
    again = mixing.mix_sources(docs.repartition(7), mixing.repeating_weights(docs)).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)


def test_mix_of_odd_rows(spark, odd):
    sized = odd.withColumn("size", tables.count_words("text"))
    mixed = mixing.mix_sources(sized, mixing.repeating_weights(sized), order_by=("doc_id", "text"))
    assert mixed.count() == odd.count()
    assert mixing.repeat_documents(mixed).agg(F.sum("size")).first()[0] == mixed.agg(F.sum("taken")).first()[0]
    assert mixing.mix_sources(sized.limit(0), mixing.repeating_weights(sized)).count() == 0


# Line dedup


def test_common_blocks_are_equal_and_in_order():
    rng = random.Random(2)
    for _ in range(500):
        one, other = ([rng.randint(0, 9) for _ in range(rng.randint(0, 12))] for _ in range(2))
        end = end_other = 0
        for a, b, n in lines.common_blocks(one, other):
            assert n and a >= end and b >= end_other and one[a:a + n] == other[b:b + n]
            end, end_other = a + n, b + n
    assert lines.common_blocks([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1, 2), (4, 4, 1)]


def test_later_documents_lose_shared_blocks(spark):
    rng = random.Random(3)
    block = [prose(rng, 12).replace("\n", " ") for _ in range(3)]
    block.insert(1, "Yes.")
    own = [prose(rng, 12).replace("\n", " ") for _ in range(6)]
    rows = [(1, "\n".join([own[0], *block, own[1]]), "s"), (2, "\n".join(["Yes.", own[2], *block]), "s"),
            (3, "\n".join([own[3], "Yes.", own[4]]), "s"), (4, None, "s")]
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Yes.\n" + own[2], 4), 3: (rows[2][1], 0), 4: (None, 0)}


def test_further_copies_and_moved_blocks_go(spark):
    notice, one, two = (" ".join(f"{name}{k}" for k in range(9)) for name in ("notice", "one", "two"))
    rows = [(1, f"{notice}\n{one}\nshort\n{two}", "s"), (2, f"{notice}\nown\n{two}\nmine\n{one}\nshort\nlast\n{notice}", "s")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "own\nmine\nlast"}


def test_copies_made_of_short_lines_go(spark):
    verse = "\n".join(f"verse {k} goes\n" if k % 3 else f"on {k}" for k in range(12))
    chinese = "我们今天早上一起去公园散步然后回家吃饭"
    rows = [(1, verse, "s"), (2, verse, "s"), (3, f"Yes.\n{verse}\nNo.", "s"), (4, chinese, "s"), (5, f"好\n{chinese}", "s"),
            (6, "on 0\nelse", "s")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: verse, 2: "", 3: "Yes.\nNo.", 4: chinese, 5: "好", 6: "on 0\nelse"}


@pytest.mark.parametrize("stretch", [3, 1024])
def test_copied_blocks_go_from_long_documents(spark, monkeypatch, stretch):
    monkeypatch.setattr(lines, "STRETCH", stretch)
    rng = random.Random(11)
    first = [" ".join(rng.choices("abcdefgh", k=rng.choice([2, 12]))) + f" {i}" for i in range(60)]
    own = [f"{i} " + prose(rng, 12).replace("\n", " ") for i in range(30)]
    long_at = [i for i, line in enumerate(first) if len(line.split()) > 8]
    a, b = long_at[2], long_at[-3]
    later = own[:10] + first[a:b + 1] + own[10:]
    rows = [(1, "\n".join(first), "s"), (2, "\n".join(later), "s"), (3, "\n".join(first), "s"), (4, "\n".join(own[:3]), "s")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "\n".join(own), 3: "", 4: ""}


# Sentence spans


def test_sentences_join_to_the_text():
    for text in [b"", b" ", b"a. b? c\nd.e f!\n\n g", b"...\n. x", b"x.\n", *(t.encode() for t in ODD_TEXTS if t)]:
        assert b"".join(sentences.split_sentences(text)) == text


def test_copies_of_short_and_unspaced_texts_go(spark):
    passage = "我们今天早上一起去公园散步。然后回家吃饭，下午又去图书馆看书！晚上大家坐在院子里聊天，直到很晚才睡觉。"
    rows = [(1, "Thank you. Come again!", "s"), (2, "Thank you.\nCome again!", "s"), (3, "Thank you.", "s"),
            (4, f"昨天下雨了。{passage}", "s"), (5, f"{passage}明天会晴。", "s")]
    got = {r.doc_id: r.text for r in sentences.drop_repeated_passages(documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "", 3: rows[2][1], 4: rows[3][1], 5: "明天会晴。"}
    long = passage.replace("。", "").replace("，", "").replace("！", "") * 3
    assert len(sentences.split_sentences(long.encode())) > 3 and b"".join(sentences.split_sentences(long.encode())).decode() == long


def test_repeated_passages_go_and_others_stay(spark):
    rng = random.Random(4)
    passage = " ".join("".join(rng.choices("klmnop", k=6)) + ("." if i % 9 == 8 else "") for i in range(54))
    own = [prose(rng, 50).replace("\n", " ").rstrip(".") + "." for _ in range(4)]
    rows = [(1, f"{own[0]} {passage} {own[1]}", "s"), (2, f"{own[2]}\n{passage}\n{own[3]}", "s"), (3, own[0][:80], "s")]
    got = {r.doc_id: r.text for r in sentences.drop_repeated_passages(documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: f"{own[2]}\n{own[3]}", 3: rows[2][1]}


# Quality rules


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    kept = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(kept) - len(set(kept)), len(repeated), failed)


def test_measures_and_verdict(spark, odd):
    rng = random.Random(5)
    texts = [prose(rng) for _ in range(20)] + [" ".join(rng.choices("ab", k=50)) for _ in range(20)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    for row in quality.judge(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == measures(row.text or "")
        assert row.kept == (row.broken_rule is None) and not (row.kept and row.base_failed)
        assert row.kept or row.doc_id not in range(100, 120)
    assert quality.judge(docs.limit(0)).count() == 0


def test_vowel_signs_count_as_letters():
    few_letters = next(rule for rule in quality.RULES if rule.name == "few_letters")
    assert not few_letters.broken_by(quality.Text("എനിക്ക് മലയാളത്തിൽ എഴുതാനും വായിക്കാനും ഇഷ്ടമാണ്".encode()))
    assert few_letters.broken_by(quality.Text(b"== -- == (1) -- == -- a"))


def test_order_of_rules_does_not_change_the_verdict(spark):
    rng = random.Random(6)
    texts = [prose(rng), prose(rng).upper(), prose(rng).replace(" ", " ### "), re.sub(r"\s", "!!!!!!!!!!!! ", prose(rng))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rules in (quality.RULES, quality.RULES[::-1]):
        assert [r.kept for r in quality.judge(docs, rules).orderBy("doc_id").collect()] == [True, False, False, False]


# WARC


def test_archives_round_trip(spark, tmp_path):
    tricky = "WARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\né"
    pages = [(4, "http://a/\r\nX: 1", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (9, None, "<p>same</p>"),
             (5, "u", tricky), (6, "u", None), (7, "u", ""), (8, "u", "x" * 100000), (None, "u", "<p>none</p>"), (2, "http://b/", "<p>same</p>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    warc.write_archives(frame, str(tmp_path / "all"))
    records = warc.read_archives(spark, str(tmp_path / "all"))
    assert {bytes(r.payload) for r in records.filter("page_id = 5").collect()} == {tricky.encode()}
    got = sorted(map(tuple, warc.resolve_revisits(records).collect()), key=str)
    first = {"<p>same</p>": 2, "": 6}
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        original = first.get(html or "", page_id)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, len(data), digest, *(("response", None) if original == page_id else ("revisit", original))))
    assert got == sorted(expected, key=str)


def test_small_payloads_are_stored_again(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "few"), min_bytes=3)
    kinds = {r.page_id: r.record_type for r in warc.read_archives(spark, str(tmp_path / "few")).collect()}
    assert kinds == {1: "response", 2: "response", 3: "response", 4: "revisit"}


# SimHash


def brute_fingerprint(text):
    import xxhash
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, most):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= most and label[a] < label[b]:
                    label[b] = label[a]
                    changed = True
    return label


def test_fingerprints(odd):
    for text in [*ODD_TEXTS, "A b", "A B c D", prose(random.Random(7), 300)]:
        assert simhash.fingerprint((text or "").encode()) == brute_fingerprint(text or "")


@pytest.mark.parametrize("bucket_rows", [4, 256])
def test_links_find_all_components(spark, bucket_rows):
    rng = random.Random(8)
    values = {0, (1 << 64) - 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 9)):
            values.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    nodes = spark.createDataFrame([(v,) for v in signed], "bits long")
    edges = [(signed[r.src], signed[r.dst]) for r in simhash.links(nodes, bucket_rows=bucket_rows).collect()]
    expected, found = components(sorted(values), 3), {v: v for v in values}
    for _ in values:
        for a, b in edges:
            found[a] = found[b] = min(found[a], found[b])
    assert found == expected


def test_groups_of_odd_rows(spark, odd):
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    texts = [r.text for r in kept.collect()]
    values = {brute_fingerprint(r.text or "") for r in odd.collect()}
    assert len(texts) == len(set(components(sorted(values), 3).values()))
    assert simhash.drop_near_duplicates(odd.limit(0)).count() == 0


# Tokens


def test_tree_encoding_equals_encoding_at_once(spark, odd):
    ranks = tokens.read_ranks()
    vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=tokens.PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    rng = random.Random(9)
    parts = ["'", "'re", "'s", "r", "e", " ", "  ", "\n", " \n ", "12", "the", " word", "!?", "é", "中文", "\U0001f600", " ", "aaaa", "<|endoftext|>"]
    small = tokens.TreeEncoder(ranks, leaf=5, window=3)
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        ids = small.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text), text
        assert b"".join(small.decode(ids)) == text.encode()
    for row in tokens.token_digests(odd.select("doc_id", "text", F.col("text").alias("copy")), ranks).collect():
        ids = plain.encode_ordinary(row["copy"] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row["copy"] or "").encode()).hexdigest()
    assert tokens.encode_documents(odd, ranks).columns == [*odd.columns, "token_ids"]


# Licenses


def test_licenses_are_found_in_other_spellings(spark, odd):
    known = licensing.known_licenses(spark)
    mit = known.filter("license_id = 'MIT' AND text LIKE '%WARRANTY%'").first().text
    changed = mit.upper().replace("\n", " \r\n ").replace('"', "'").replace("COPYRIGHT (C) <YEAR> <COPYRIGHT HOLDERS>", "© 2020 A. Person").replace("LICENSE", "LICENCE")
    rows = [(50, changed, "s"), (51, "Some text.\n* Licensed under CC BY-NC 4.0 *\nreleased under the MIT licence", "s"), (52, mit + " But not this.", "s")]
    got = {r.doc_id: (r.license_id, r.notices) for r in licensing.find_licenses(documents(spark, rows), known).collect()}
    assert got == {50: ("MIT", []), 51: (None, ["CC-BY-NC-4.0", "MIT"]), 52: (None, [])}
    found = licensing.find_licenses(odd, known)
    assert found.count() == odd.count() and found.filter("license_id IS NOT NULL").count() == 0


def test_full_texts_are_found_under_any_title_and_holder(spark):
    known = licensing.known_licenses(spark)
    full = {r.license_id: r.text for r in known.collect() if len(r.text) > 5000 and "how to apply" not in r.text.lower()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= full.keys()
    mit = known.filter("license_id = 'MIT' AND text LIKE '%WARRANTY%'").first().text
    body = mit[mit.index("Permission"):]
    texts = [("MIT", start + body) for start in ("", "\n# The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n", "Copyright Some Foundation and other contributors\n\n")]
    # A line may break anywhere, also before a word that could start a copyright line.
    texts += [(name, text.replace(" copyright ", "\ncopyright ")) for name, text in full.items()] + [(None, "The MIT License"), (None, "Apache License\n" + "word " * 99)]
    found = licensing.find_licenses(documents(spark, [(i, text, "s") for i, (_, text) in enumerate(texts)]), known)
    assert {r.doc_id: r.license_id for r in found.collect()} == {i: name for i, (name, _) in enumerate(texts)}


# Merkle trees


def test_fingerprints_follow_the_next_document(spark, odd):
    rows = odd.select("doc_id", "text").collect()
    got = merkle.compare_with_next(odd.repartition(3)).collect()
    ids = [r.doc_id for r in rows if r.doc_id not in (3, 5, None)]
    texts = {r.doc_id: r.text or "" for r in rows}
    found = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    for i in (6, 7):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[i + 1][:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[7].near_next == 1.0 and found[7].fingerprint == found[8].fingerprint
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got) and ids
    assert merkle.compare_with_next(odd.limit(0)).count() == 0


def test_leaves_fall_into_step_after_an_insertion():
    words = prose(random.Random(5), 400).split()
    one, other = (merkle.fingerprint(" ".join(w).encode()) for w in (words, [*words[:3], "inserted", *words[3:]]))
    assert 0.9 < merkle.likeness(one, other) < 1


def test_changes_are_located():
    text = "\n".join(prose(random.Random(i), 20).replace("\n", " ") for i in range(12))
    changed = text.split("\n")
    changed[7] = "Something else."
    one, other = merkle.fingerprint(text.encode()), merkle.fingerprint("\n".join(changed).encode())
    assert merkle.changed_paragraphs(one, other) == [7]
    spaced = merkle.fingerprint(text.replace(" ", "  ", 1).encode())
    assert spaced[:32] != one[:32] and spaced != one and merkle.likeness(one, spaced) > 0.95
    assert 0.8 < merkle.likeness(one, other) < 1 and merkle.likeness(one, merkle.fingerprint(b"")) == 0


# Suffix arrays


@pytest.mark.parametrize("shard_bytes", [50, 1 << 21])
def test_repeated_strings_are_cut(spark, odd, monkeypatch, shard_bytes):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(passages, "RANGE_PRINTS", 64)
    rng, length = random.Random(10), 12
    shared = prose(rng, 40)
    texts = [r.text for r in odd.select("text").collect()]
    for _ in range(40):
        a = rng.randrange(len(shared))
        texts.append(prose(rng, 8) + shared[a:a + rng.randint(5, 60)] + prose(rng, 5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for row in passages.cut_repeated_passages(docs, length).collect():
        text = data[row.doc_id]
        gone = {k for i in range(len(text) - length + 1) if times[text[i:i + length]] > 1 for k in range(i, i + length)}
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), len(gone), spans, kept)
    assert passages.cut_repeated_passages(docs.limit(0), length).count() == 0


def test_pipeline_stages_run_on_odd_rows(spark, odd_dir):
    import corpus_pipeline
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns[-1] == "token_ids" and 0 < result.count()
    empty = tables.read_table(spark, odd_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd_dir).count() == 0

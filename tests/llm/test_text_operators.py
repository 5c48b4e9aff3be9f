"""Personal data, quality, language, pages, tokens, packing and shards."""

import os
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, odd_rows, prose
from tillwise.llm import (html_extraction, language_id, packing, page_layouts, personal_data, pieces, quality_rules,
                          sharding)

# Contact data below is made up for the test.
PRIVATE = ["Mail a.b+c@mail.example.org, or x@y..z, a@b.c_d@e.f now", "host 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8",
           "card 4539 1488 0343 6467 or 4539148803436468", "call +1 (771) 555-1655 or +12 34", "é +1 (771) 555-1655 é 1.2.3.4",
           "1234" * 5000, "a." * 4000 + "@", None, ""]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_rules_and_redaction(spark):
    found = personal_data.find_personal_data(documents(spark, list(enumerate(PRIVATE))))
    rows = {r.doc_id: r for r in found.collect()}
    for number, text in enumerate(PRIVATE):
        expected = sorted((m.start(), k, m.end()) for k, kind in enumerate(personal_data.KINDS)
                          for m in re.finditer(PATTERNS[kind], text or "") if _valid(kind, m[0]))
        assert [tuple(s) for s in rows[number].rule_spans] == expected
    clean = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert clean[4] == "é [phone] é [ip]" and clean[7] is None and clean[8] == ""


def test_personal_data_in_looser_formats(spark):
    # Contact data made up for the test.
    texts = ["Please call 771-555-1655 today", "write to jane.doe [at] mail [dot] org now", "on 2024-01-02 10 30 we met", "order 771-555-1655",
             "host 192.168.100.200"]
    found = personal_data.redact(personal_data.find_personal_data(documents(spark, list(enumerate(texts)))))
    clean = [r.text for r in found.orderBy("doc_id").collect()]
    assert clean == ["Please call [phone] today", "write to [email] now", texts[2], texts[3], "host [ip]"]


def test_trees_learn_format():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (600, len(personal_data.FEATURES))).astype(float)
    x[:, 0] = 3
    trees, limits = personal_data.fit_candidate_trees(x, ((x[:, 2] > 5) & (x[:, 4] > 3)).astype(float))
    score = sum(personal_data._tree_values(t, x) for t in trees)
    assert (score[(x[:, 2] > 5) & (x[:, 4] > 3)] >= limits[3]).mean() > 0.9


def test_text_statistics():
    text = "a b c a b c\nx # y\nx # y\n\n \n"
    found = dict(zip(quality_rules.STATISTICS, quality_rules.text_statistics(text)))
    assert [found[k] for k in quality_rules.STATISTICS[:5]] == [12, 12, 2, 1, 12]
    assert quality_rules.text_statistics(None) == quality_rules.text_statistics("") == (0,) * 9


def test_quality_rules_drop_labelled_junk(spark):
    rows = odd_rows() + [(1000 + k, prose(k)) for k in range(90)] + [(2000 + k, prose(k).replace(" ", " ### ")) for k in range(90)]
    labels = spark.createDataFrame([(i, int(i < 2000)) for i, _ in rows if i and i >= 1000 and i % 2], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents(spark, rows), labels).collect()}
    assert all(found[1000 + k].kept and not found[2000 + k].kept for k in range(90))
    assert found[1].base_failed and found[9].base_failed
    unlabelled = quality_rules.apply_quality_rules(documents(spark, rows), labels.where("false"))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_language_on_held_out_texts(spark):
    words = {"aa": "the and of thing", "bb": "der und ein straße", "cc": "él que niño corazón"}
    rng = np.random.default_rng(5)
    rows = [(k, " ".join(rng.choice(words[lang].split(), 30)), lang) for k, lang in enumerate(sorted(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where(~language_id.held_out()))
    found = language_id.identify_languages(docs, model)
    assert found.where(language_id.held_out() & (F.col("lang") != F.col("lang_pred"))).count() == 0
    odd = {r.doc_id: r for r in language_id.identify_languages(documents(spark, [(1, None), (2, "12 !"), (3, "the thing")]), model).collect()}
    assert [odd[k].lang_pred for k in (1, 2, 3)] == ["und", "und", "aa"] and odd[1].rejected and odd[1].score == 0
    nothing = language_id.train_language_model(docs.where("false"))
    unknown = language_id.identify_languages(documents(spark, [(1, None), (2, "12 !"), (3, "the thing")]), nothing).collect()
    assert {(r.doc_id, r.lang_pred, r.score, r.rejected) for r in unknown} == {(1, "und", 0, True), (2, "und", 0, True), (3, "und", 0, False)}


def test_main_text_of_unseen_layouts(spark):
    field = html_extraction.fit_field(page_layouts.labelled_pages())
    right = [(sum(field.features.get(x, 0) for x in features) > 0) == main
             for page in page_layouts.labelled_pages(100, seed=99) for features, main in page]
    assert np.mean(right) > 0.9
    html = ("<head><title>T</title></head><nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>First  <b>bo</b>ld\nline.<p>Second one."
            "<div class='ad'>Buy now</div></article><section class=comments><p>Me too!</p></section><footer>&copy; X</footer><script>x('</p>')</script>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_extraction.extract_main_text(pages, field).collect()}
    text = "A & B First bold line. Second one."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_tokens_restore_every_text(spark):
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [t for _, t in odd_rows()] + ["  two  spaces ", "a\n\nb", "▁ mark", "漢字 \x1f end", "x" * 300]
    encoded = pieces.encode_documents(documents(spark, list(enumerate(texts))), model)
    assert encoded.where("not restored").count() == 0
    decoded = {r.doc_id: r.text for r in pieces.decode_documents(encoded, model).collect()}
    assert decoded == {k: t or "" for k, t in enumerate(texts)}
    for word in ("▁abc", "▁the", "ab漢"):  # the best of all segmentations
        data, ids = word.encode(), {s.replace(b" ", "▁".encode()): k for k, s in enumerate(model.surface) if k not in model.byte_ids and s}
        best = max(sum(model.scores[ids[p]] if p in ids else model.fallback if len(p.decode(errors="ignore")) == 1 else -np.inf for p in parts)
                   for cuts in product([0, 1], repeat=len(data) - 1)
                   for parts in [re.findall(rb"(?s)[^\0]+", b"".join(bytes([c]) + b"\0" * s for c, s in zip(data, (*cuts, 0))))])
        found, at = 0.0, 0
        for number in model.search(data):
            found += model.fallback / 3 if number in model.byte_ids else model.scores[number]
        assert found == pytest.approx(best)


def test_packing_wastes_least(spark):
    lengths, counts = np.array([1, 4, 5, 9, 20, 21]), np.array([5, 1, 7, 2, 3, 1])
    best = min(sum(min(e for e in (*ends, 21) if e >= x) * n for x, n in zip(lengths, counts)) for ends in product(lengths, repeat=2))
    ends = packing.best_boundaries(lengths, counts, 3)
    assert sum(min(e for e in ends if e >= x) * n for x, n in zip(lengths, counts)) == best
    found = packing.pack_documents(documents(spark, odd_rows()), buckets=4, token_budget=500).toPandas()
    assert len(found) == len(odd_rows()) and (found.n_tokens <= found.padded_to).all()
    batches = found.groupby(["bucket", "batch"]).agg(n=("place", "size"), last=("place", "max"), size=("padded_to", "max"))
    assert ((batches["n"] == batches["last"] + 1) & ((batches["n"] * batches["size"] <= 500) | (batches["n"] == 1))).all()


def test_shards_keep_equal_texts_and_smallest_capacity(spark):
    sizes = [9, 7, 7, 5, 4, 4, 4, 2, 1, 1]
    histogram = [(s, sizes.count(s)) for s in sorted(set(sizes), reverse=True)]
    cuts = sharding.smallest_capacity_cuts(histogram, 3)
    rank = {s: 0 for s in sizes}
    loads = [0, 0, 0]
    for s in sizes:
        loads[sum(s < c or (s == c and rank[s] >= r) for c, r in cuts)] += s
        rank[s] += 1
    best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(11) for b in range(a, 11))
    assert max(loads) == best
    rows = odd_rows() + [(300 + k, prose(k, 30)) for k in range(100)]
    found = sharding.shard_documents(documents(spark, rows), shards=5).toPandas()
    assert len(found) == len(rows) and found.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(part) == list(range(len(part))) for _, part in found.groupby("shard").slot)


def test_empty_tables(spark):
    none = documents(spark, [(1, "a")]).where("false")
    assert packing.pack_documents(none).count() == sharding.shard_documents(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert quality_rules.apply_quality_rules(none, none.selectExpr("doc_id", "1 as quality")).count() == 0

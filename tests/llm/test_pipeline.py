"""Tests that each pipeline stage removes exactly the test records intended for it."""

import hashlib
from collections import Counter

import corpus_pipeline
from rowlog.storage import materialize
from tests.helpers import bag, collect_dicts, create_df
from tests.llm.corpus import edited, generate_words, table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # The toxic word and the benchmark item are synthetic.
    item = generate_words("item", 30)
    menu = "Home | About | Contact"
    words_by_id = {n: generate_words(n, 120) for n in range(100)}
    words_by_id |= {
        n: [*generate_words(n, 60), "grimtoad", *generate_words(-n, 60)]
        for n in range(100, 130)
    }
    words_by_id |= {
        200: words_by_id[1],
        201: edited(words_by_id[1], {50}),
        300: generate_words(300, 80) + item,
    }
    texts = {
        n: f"{menu}\n" * (n % 2) + " ".join(words) for n, words in words_by_id.items()
    }
    texts |= {400: menu, 401: "", 402: None, None: "without an id"}
    rows = [
        (n, text, text and "en", text and f"site{len(text) % 9}", len(text or ""))
        for n, text in texts.items()
    ]
    labels = [(n, int(n >= 100)) for n in range(130)]
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = create_df(spark, [(0, " ".join(item))], "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    documents, removed_by_stage = table(spark, rows + rows[:1], DOCUMENT_SCHEMA), {}
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered = materialize(stage(spark, documents, str(tmp_path)))
        assert filtered.dtypes == documents.dtypes
        removed_ids = bag(documents.select("doc_id")) - bag(filtered.select("doc_id"))
        removed_by_stage[name], documents = (
            sorted(doc_id for (doc_id,) in removed_ids),
            filtered,
        )
    assert removed_by_stage == {
        "toxicity": list(range(100, 130)),
        "line_dedup": [400],
        "near_dedup": [0, 200, 201],
        "decontamination": [300],
    }

    remaining = {
        row["doc_id"]: (row["text"] or "", row["n_chars"])
        for row in collect_dicts(documents)
    }
    assert all(
        menu not in text and len(text) == n_chars
        for text, n_chars in remaining.values()
    )
    encoded = tokenize(spark, documents, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert bag(encoded) == Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, (text, _) in remaining.items()
    )


def test_keeps_one_intact_copy_of_article_duplicated_across_sites(spark, tmp_path):
    def wrap_lines(words):
        return "\n".join(
            " ".join(words[start : start + 40]) for start in range(0, len(words), 40)
        )

    article = generate_words("article", 200)
    texts = [wrap_lines(article)] * 6 + [
        wrap_lines(edited(article, {position})) for position in (7, 150)
    ]
    rows = [(n, text, "en", f"site{n}", len(text)) for n, text in enumerate(texts)]
    documents = table(spark, rows, DOCUMENT_SCHEMA)
    for stage in (corpus_pipeline.strip_boilerplate, corpus_pipeline.keep_one_copy):
        documents = materialize(stage(spark, documents, str(tmp_path)))
    assert bag(documents.select("doc_id", "text")) == {(0, texts[0]): 1}


def run_stages_on_texts(spark, stages, texts, data_dir):
    """Run the stages with a distinct source per text and return sorted (doc_id, text) pairs."""
    rows = [(n, text, "en", f"site{n}", len(text)) for n, text in enumerate(texts)]
    documents = table(spark, rows, DOCUMENT_SCHEMA)
    for stage in stages:
        documents = materialize(stage(spark, documents, str(data_dir)))
    return sorted(map(tuple, documents.select("doc_id", "text").collect()))


def test_removes_long_shared_passage_from_distinct_documents(spark, tmp_path):
    passage = " ".join(generate_words("passage", 60))
    unique_texts = [" ".join(generate_words(n, 40)) for n in range(6)]
    texts = [f"{passage}\n{text}" for text in unique_texts]
    stages = corpus_pipeline.strip_boilerplate, corpus_pipeline.keep_one_copy
    assert run_stages_on_texts(spark, stages, texts, tmp_path) == list(
        enumerate(unique_texts)
    )


def test_deduplication_keeps_one_copy_regardless_of_length_or_edited_lines(
    spark, tmp_path
):
    article = generate_words("article", 200)
    notice = " ".join(generate_words("notice", 15))
    versions = [article] * 5 + [edited(article, {60})]
    texts = [f"{' '.join(words[:130])}\n{' '.join(words[130:])}" for words in versions]
    stages = corpus_pipeline.strip_boilerplate, corpus_pipeline.keep_one_copy
    assert run_stages_on_texts(spark, stages, texts + [notice] * 5, tmp_path) == [
        (0, texts[0]),
        (6, notice),
    ]


def test_detects_benchmark_item_after_middle_line_is_removed_as_boilerplate(
    spark, tmp_path
):
    # The benchmark items are synthetic.
    items = [
        (
            n,
            "\n".join(
                " ".join(generate_words(f"item {n} {line}", size))
                for line, size in enumerate(sizes)
            ),
        )
        for n, sizes in enumerate([(20, 25, 15), (7, 25, 7)])
    ]
    create_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    contaminated = [
        " ".join([*generate_words(n, 50), items[n % 2][1], *generate_words(n + 50, 50)])
        for n in range(10)
    ]
    clean_text = " ".join(generate_words("clean", 100))
    stages = corpus_pipeline.strip_boilerplate, corpus_pipeline.drop_benchmark_leaks
    assert run_stages_on_texts(
        spark, stages, [clean_text, *contaminated], tmp_path
    ) == [(0, clean_text)]


def test_pipeline_returns_no_rows_for_empty_corpus(spark, empty_corpus_dir):
    assert collect_dicts(corpus_pipeline.run(spark, empty_corpus_dir)) == []

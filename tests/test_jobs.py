"""End-to-end tests that run jobs through the CLI, from raw input files to written output."""

import json

import pytest

from tests.support import collect_sorted_tuples, read_output_lines
from trainyard import cli
from trainyard.execution import create_local_df
from trainyard.functions.pictures import to_model_tensor
from trainyard.models.inference import batch_infer
from trainyard.plans.corpus.masked_language import evaluate_language_model
from trainyard.plans.corpus.questions import build_contexts, index_documents
from trainyard.plans.encyclopedia.words import clean_wiki_dump, train_word_vectors
from trainyard.plans.images.features import sample_features
from trainyard.plans.ratings.parsing import parse_rating_files
from trainyard.plans.ratings.splitting import restore_rating_ids
from trainyard.plans.reviews.sentiment import score_page_titles
from trainyard.sources.datasets import IMAGES


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and returns its output directory.

    Each extra keyword argument is written to an input file and passed as the matching option.
    """

    def run_command(command, *options, output="output", **inputs):
        for name, text in inputs.items():
            (tmp_path / name).write_text(text, "utf-8")
            options += (f"--{name.replace('_', '-')}", tmp_path / name)
        cli.main([command, "--output", str(tmp_path / output), *map(str, options)])
        return tmp_path / output

    return run_command


def read_report(output_dir, name):
    return [
        json.loads(line)
        for line in sorted(read_output_lines(output_dir / "reports" / name))
    ]


def test_query_result_can_be_saved(spark, tables, tmp_path):
    save_path = str(tmp_path / "saved")
    cli.main(
        ["query", "rating_stats", "--data-dir", tables.folder, "--save", save_path]
    )
    assert spark.read.parquet(save_path).first().n_ratings == len(
        tables.rows("ratings")
    )


def test_flight_features_reuse_existing_dictionaries(spark, run):
    line_template = "2000,1,1,6,900,1000,AA,1,60,{},{},100,0,5\n"
    first_dir = run("build-flight-features", flights=line_template.format("XXX", "YYY"))
    options = "--dictionaries", first_dir / "dictionaries"
    second_dir = run(
        "build-flight-features",
        *options,
        output="later",
        flights=line_template.format("YYY", "NEW"),
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(second_dir / "features"))["origin_id", "dest_id"]
    ) == [(1, None)]


def test_ratings_are_partitioned_by_preset_and_split(spark, run):
    output_dir = run(
        "split-ratings-by-date",
        rating_files="5:\n1,4,2005-07-01\n2,3,2005-12-24\nbad\n",
    )
    assert read_output_lines(output_dir / "sets/preset=6m/split=train") == ["1\t5\t4.0"]
    assert [tuple(row.values()) for row in read_report(output_dir, "sets")] == [
        ("6m", "train", 1, 1),
        ("full", "train", 1, 1),
    ]
    assert spark.read.parquet(str(output_dir / "quarantine")).first()[1:] == (
        4,
        "bad_line",
        "bad",
    )


def test_large_rating_file_is_parsed_by_multiple_tasks(spark):
    text = "5:\n" + "1,4,2005-07-01\n" * 80_000
    parsed_df = parse_rating_files(
        create_local_df(spark, [(1, text)], "movie_id long, rating_file string")
    )
    agg_exprs = "count_if(status = 'ok')", "max(line_no)", "count(DISTINCT task)"
    stats_df = parsed_df.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        *agg_exprs
    )
    assert stats_df.first() == (80_000, 80_001, 3)


RATINGS_CSV = "user,movie,rating,time\n1,8,2.5,20\n1,8,4,10\n1,9,,30\n2,9,5,10\n"


def test_ratings_are_split_per_user(spark, run):
    output_dir = run("split-ratings-by-user", ratings=RATINGS_CSV)
    assert read_output_lines(output_dir / "sets/split=train") == ["1\t8\t4.0"]
    assert sorted(read_output_lines(output_dir / "sets")) == ["1\t8\t2.5", "1\t8\t4.0"]
    assert collect_sorted_tuples(
        spark.read.parquet(str(output_dir / "quarantine"))
    ) == [(3, 1, 9, None, 30)]


def test_indexes_map_back_to_original_ids(spark, run):
    output_dir = run("index-rating-ids", ratings=RATINGS_CSV)
    restored_df = restore_rating_ids(
        *(spark.read.parquet(str(output_dir / n)) for n in ("ratings", "id_maps"))
    )
    actual = collect_sorted_tuples(restored_df["rating_id", "user_id", "movie_id"])
    assert actual == [(1, 1, 8), (2, 1, 8), (3, 1, None), (4, None, None)]


def test_review_dataset_is_written_as_json_lines(run):
    reviews = [
        {"overall": stars, "summary": "<b>A</b>", "reviewText": "&amp;"}
        for stars in (1, 3, 5)
    ]
    output_dir = run(
        "build-review-dataset",
        "--min-length",
        2,
        reviews="\n".join(map(json.dumps, reviews)),
    )
    assert list(map(json.loads, sorted(read_output_lines(output_dir / "sets")))) == [
        {"label": label, "sentences": "a &"} for label in (0, 1)
    ]
    assert [(row["label"], row["n"]) for row in read_report(output_dir, "labels")] == [
        (-1, 1),
        (0, 1),
        (1, 1),
    ]


def test_character_export_is_skipped_when_already_complete(run):
    for reviews in ('5,"A,","b\nc"\n3,x,y\n', "1,other,review\n"):
        output_dir = run("export-review-characters", reviews=reviews)
        assert read_output_lines(output_dir) == ["1,3,0,2,38,1" + ",0" * 1009]


def test_topic_export_shuffles_lines_and_keeps_them_intact(run):
    output_dir = run(
        "export-topic-lines",
        abstracts="".join(f'{n},"é, {n}",\n' for n in range(10, 60)),
    )
    lines = read_output_lines(output_dir)
    assert (
        lines != sorted(lines) == [f"__label__{n} , é  {n} ,  " for n in range(10, 60)]
    )


def test_sentence_file_is_augmented(run):
    inputs = {
        "sentences": "pos\tBig!\nneg\t?",
        "synonyms": "1\tbig\n1\tlarge",
        "stop_words": "big",
    }
    lines = read_output_lines(run("augment-sentence-file", "--variants", 7, **inputs))
    assert len(lines) == 7 and set(lines) == {"pos\tbig", "pos\tlarge big"}


def test_existing_corpus_and_vectors_are_reused(spark, run):
    dump = f"<page><id>1</id><text a='b'>{'[[a|Word]] 1 ' * 5}</text></page>"
    output_dir = run("train-word-vectors", dump=dump)
    assert read_output_lines(output_dir / "corpus") == [" ".join(["word one"] * 5)]
    assert clean_wiki_dump(spark, "no such dump", str(output_dir)).first().n_words == 10
    assert train_word_vectors(spark, "no such dump", str(output_dir)).count() == 2


def test_accepted_candidates_can_be_used_as_venue_table(run, tmp_path):
    candidates_dir = run(
        "list-stadium-candidates",
        matches="date,home,visitor,h,v\n2000-01-01,Alpha FC,Omega,AAA,AAA\n",
        venues='club,venue,city,point,country,code\nAlpha,"The, Bowl",,Point(1.5 -2),Aland,AAA\n',
    )
    assert (
        'Alpha FC,AAA,1,Aland,Alpha,"The, Bowl",0.7692307692307693,-2.0,1.5'
        in read_output_lines(candidates_dir)
    )
    venues_path = run(
        "accept-stadium-candidates",
        "--candidates",
        candidates_dir,
        output="venues.parquet",
    )
    options = (
        "--matches",
        tmp_path / "matches",
        "--venues",
        venues_path,
        "--threshold",
        0.99,
    )
    (coverage,) = read_report(
        run("locate-matches", *options, output="located"), "coverage"
    )
    assert (coverage["home_unmatched"], coverage["visitor_unmatched"]) == (0, 1)


def test_image_files_are_partitioned_with_content_unchanged(spark, run, tmp_path):
    (tmp_path / "tree/cats").mkdir(parents=True)
    for i in range(5):
        (tmp_path / f"tree/cats/{i}.jpg").write_bytes(bytes([i]))
    output_dir = run("split-picture-folder", "--pictures", tmp_path / "tree")
    validation_df = spark.read.parquet(
        str(output_dir / "pictures/split=val/class=cats")
    )
    assert collect_sorted_tuples(validation_df["file_path", "content"]) == [
        ("cats/4.jpg", b"\x04")
    ]
    assert [(row["split"], row["n"]) for row in read_report(output_dir, "files")] == [
        ("train", 4),
        ("val", 1),
    ]


def test_saved_index_supports_retrieval_with_custom_embedding_model(spark, tmp_path):
    def embed(text):
        return batch_infer(
            lambda: lambda texts: [[t.count(c) for c in "ab"] for t in texts], text
        )

    (tmp_path / "documents").mkdir()
    (tmp_path / "documents/only.txt").write_text("aaa\n\nbbb\n\naab")
    (tmp_path / "questions.txt").write_text("a\nb\n")
    documents_path, questions_path, index_path = (
        str(tmp_path / n) for n in ("documents", "questions.txt", "i")
    )
    index_documents(spark, documents_path, index_path, chunk_size=6, embed=embed)
    contexts_df = build_contexts(
        spark, questions_path, index_path, passages=2, embed=embed
    )
    assert collect_sorted_tuples(contexts_df["item_id", "context"]) == [
        (1, "aaa\n\naab"),
        (2, "bbb\n\naab"),
    ]


def test_pretrained_model_can_extract_image_features(spark):
    def extract_brightness():
        tensor = to_model_tensor(resize=4, crop=2, normalize=False)
        return batch_infer(lambda: lambda tensors: tensors.mean(axis=1), tensor)

    rows = [(f"cats/{n}.png", 4, 4, 1, [n] * 16) for n in (1, 2)]
    features_df = sample_features(
        create_local_df(spark, rows, IMAGES.schema), 1, extract_brightness
    )
    assert collect_sorted_tuples(
        features_df["class_rank", "in_sample", "features"]
    ) == [(1, True, [1]), (2, False, [2])]


def test_saved_language_model_can_be_evaluated(spark, run, tmp_path):
    model_dir = run(
        "pretrain-language-model", "--epochs", 1, documents="one two three " * 200
    )
    metrics = evaluate_language_model(
        spark, str(tmp_path / "documents"), str(model_dir)
    ).first()
    assert metrics.n_masked == 90 and 0 < metrics.loss < 5


def test_page_titles_are_scored_by_saved_sentiment_model(spark, run, tmp_path):
    output_dir = run("train-word-sentiment", reviews="5,good,\n1,bad,\n" * 10)
    pages = [
        {"page_id": n, "html": f"<title>{t}</title>"}
        for n, t in enumerate(["Bad", "GOOD"])
    ]
    (tmp_path / "pages").write_text("\n".join(map(json.dumps, pages)))
    scored_df = score_page_titles(
        spark, str(tmp_path / "pages"), str(output_dir / "model")
    )
    assert collect_sorted_tuples(scored_df["page_id", "sentiment"]) == [
        (0, "Negative"),
        (1, "Positive"),
    ]
    assert set(read_output_lines(output_dir / "sets")) == {
        "__label__0 , bad ,  ",
        "__label__1 , good ,  ",
    }

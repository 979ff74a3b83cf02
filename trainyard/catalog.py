"""Registry of all jobs and queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from trainyard import plans, streaming
from trainyard.plans.corpus.masked_language import (
    evaluate_language_model,
    pretrain_language_model,
)
from trainyard.plans.corpus.questions import build_contexts, index_documents
from trainyard.plans.encyclopedia.augmenting import augment_sentence_file
from trainyard.plans.encyclopedia.tagging import tag_texts
from trainyard.plans.encyclopedia.topics import (
    export_topic_lines,
    train_topic_classifier,
)
from trainyard.plans.encyclopedia.words import (
    clean_wiki_dump,
    embed_words,
    train_subword_vectors,
    train_word_vectors,
)
from trainyard.plans.flights.delay_models import train_delay_models
from trainyard.plans.flights.features import build_flight_features
from trainyard.plans.football.stadiums import (
    accept_stadium_candidates,
    list_stadium_candidates,
    locate_matches,
)
from trainyard.plans.football.travels import draw_route_map
from trainyard.plans.fraud.loading import load_fraud_tables
from trainyard.plans.fraud.training import train_fraud_model
from trainyard.plans.images.classifying import (
    publish_class_means,
    train_picture_classifiers,
)
from trainyard.plans.images.features import lay_out_pictures
from trainyard.plans.images.preparation import (
    augment_pictures,
    convert_to_grayscale,
    prepare_tensors,
    split_picture_folder,
)
from trainyard.plans.images.transfer import train_final_layer
from trainyard.plans.ratings.exploring import title_ratings
from trainyard.plans.ratings.recommending import (
    list_top_movies,
    measure_predictions,
    predict_for_newcomers,
    train_recommender,
)
from trainyard.plans.ratings.splitting import (
    index_rating_ids,
    split_ratings_by_date,
    split_ratings_by_user,
)
from trainyard.plans.reviews.dataset import build_review_dataset
from trainyard.plans.reviews.encoding import export_review_characters
from trainyard.plans.reviews.sentiment import (
    score_page_titles,
    train_character_sentiment,
    train_word_sentiment,
)
from trainyard.plans.timeseries.sensors import augment_recordings
from trainyard.plans.timeseries.stocks import forecast_stocks
from trainyard.plans.vectors.searching import (
    diversify_neighbours,
    link_neighbours,
    weigh_affinities,
)
from trainyard.streaming.chats import current_sessions, track_sessions
from trainyard.streaming.fraud import count_alerts, raise_alerts, score_payments
from trainyard.streaming.passages import keep_index_current
from trainyard.streaming.pictures import classify_pictures
from trainyard.streaming.recommendations import recommend

JOBS: tuple[Callable[..., DataFrame], ...] = (
    load_fraud_tables,
    train_fraud_model,
    score_payments,
    raise_alerts,
    count_alerts,
    build_flight_features,
    train_delay_models,
    split_ratings_by_date,
    split_ratings_by_user,
    index_rating_ids,
    title_ratings,
    train_recommender,
    measure_predictions,
    list_top_movies,
    predict_for_newcomers,
    recommend,
    build_review_dataset,
    export_review_characters,
    train_character_sentiment,
    train_word_sentiment,
    score_page_titles,
    export_topic_lines,
    train_topic_classifier,
    tag_texts,
    augment_sentence_file,
    clean_wiki_dump,
    train_word_vectors,
    train_subword_vectors,
    embed_words,
    pretrain_language_model,
    evaluate_language_model,
    index_documents,
    keep_index_current,
    build_contexts,
    track_sessions,
    current_sessions,
    forecast_stocks,
    augment_recordings,
    locate_matches,
    list_stadium_candidates,
    accept_stadium_candidates,
    draw_route_map,
    split_picture_folder,
    convert_to_grayscale,
    prepare_tensors,
    augment_pictures,
    train_picture_classifiers,
    train_final_layer,
    lay_out_pictures,
    publish_class_means,
    classify_pictures,
    link_neighbours,
    weigh_affinities,
    diversify_neighbours,
)


def _discover_queries() -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``."""
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_query = list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if is_query and not name.startswith("_"):
                    yield function


QUERIES = {function.__name__: function for function in _discover_queries()}

"""Jobs that preprocess, score and analyse post text."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.functions import text
from moodtape.models.tagger import MAX_WORDS, TRAINING_ROUNDS, Tagger
from moodtape.operators import idioms, lemmas, scoring, tagging, wording
from moodtape.operators.sentiment import compare_scores
from moodtape.operators.versions import latest_fetch
from moodtape.plans import shared
from moodtape.sources.inputs import Inputs, read_job_output
from moodtape.sources.outputs import Outputs

log = logging.getLogger(__name__)


def _run_preprocessing(inputs: Inputs, posts: DataFrame) -> DataFrame:
    normalized_posts = posts.withColumn("letters", text.normalize_post_text())
    lookup_tables = inputs.table("lemmas"), inputs.table("word_lists")
    return lemmas.preprocess(normalized_posts, F.col("letters"), *lookup_tables)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each post's text and remove links, digits and punctuation."""
    posts = shared.current_posts(Inputs(spark, data_dir))
    return posts.select("id", text.clean_text(text.full_text()).alias("clean_text"))


def preprocess_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each post, remove stop words and lemmatise the remaining tokens."""
    inputs = Inputs(spark, data_dir)
    posts = _run_preprocessing(inputs, shared.current_posts(inputs))
    return posts.select("id", "kept_text", "lemma_text")


def _load_tagging_inputs(inputs: Inputs) -> tuple[DataFrame, str, DataFrame, DataFrame]:
    """Return posts with a clause break after the title, the text column name and lookup tables."""
    text_col = F.concat_ws(" . ", "title", "selftext").alias("text")
    posts = shared.current_posts(inputs).select("id", text_col)
    return posts, "text", inputs.table("lemmas"), inputs.table("word_lists")


def train_word_tagger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_words: int = MAX_WORDS,
    rounds: int = TRAINING_ROUNDS,
) -> DataFrame:
    """Train a part-of-speech tagger on all posts, save it, and use it to tag every token.

    Writes the model to `word_tagger`; its vocabulary holds the `max_words` most frequent words.
    Returns one row per token of `clean_text`, with its zero-based `position`, `tag` and `lemma`.
    """
    corpus = tagging.TaggingCorpus(*_load_tagging_inputs(Inputs(spark, data_dir)))
    model_df = corpus.train(max_words, rounds).as_table(spark)
    tagger = Tagger.from_table(
        Outputs(spark, output_dir).store("word_tagger", model_df)
    )
    tagged_tokens = corpus.analysed(tagger).select(
        "id", F.posexplode("words").alias("position", "word")
    )
    return tagged_tokens.select("id", "position", "word.*")


def lemmatize_in_context(
    spark: SparkSession, data_dir: str, tagger_path: str | None = None
) -> DataFrame:
    """Lemmatise each post's tokens using their part-of-speech tags.

    `tagger_path` points to a saved `word_tagger`. If omitted, one is trained on these posts first.
    """
    tagger = tagger_path and Tagger.from_table(
        read_job_output(spark, tagger_path, schemas.WORD_TAGGER_SCHEMA)
    )
    return tagging.lemmatize_in_context(
        *_load_tagging_inputs(Inputs(spark, data_dir)), tagger
    )


def score_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each post's rule-based sentiment from -1 to 1 and write it to `all_scored_posts`."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    posts = shared.current_posts(inputs).withColumn(
        "clean_text", text.clean_text(text.full_text())
    )
    scored_posts = shared.build_scorer(inputs).score(posts, F.col("clean_text"))
    stored_posts = outputs.store("all_scored_posts", scored_posts)
    log.info(
        "Scored %d posts into %s",
        stored_posts.count(),
        outputs.path("all_scored_posts"),
    )
    return stored_posts.select("id", "sentiment")


def score_idioms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post using the idioms table. An idiom's valence overrides those of its tokens."""
    inputs = Inputs(spark, data_dir)
    tokens = text.tokenize_for_scoring(text.normalize_post_text())
    idioms_df = inputs.table("idioms")
    scored_posts = idioms.score_with_idioms(
        inputs.texts("posts"), tokens, shared.build_scorer(inputs), idioms_df
    )
    return latest_fetch(scored_posts, "id").select(
        "id", "sentiment", "plain_sentiment", "n_idioms"
    )


def idiom_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each idiom occurs and how often an overlapping idiom takes precedence."""
    inputs = Inputs(spark, data_dir)
    tokens = text.tokenize_for_scoring(text.normalize_post_text())
    return idioms.count_phrase_usage(
        inputs.texts("posts"), tokens, inputs.table("idioms")
    )


def _compute_raw_scores(
    inputs: Inputs, idioms_df: DataFrame | None = None
) -> DataFrame:
    lookup_tables = inputs.table("lexicon"), inputs.table("word_lists"), idioms_df
    scored_posts = scoring.score_raw_text(
        inputs.texts("posts"), text.full_text(), *lookup_tables
    )
    return latest_fetch(scored_posts, "id").select(
        "id", "sentiment", "positive", "neutral", "negative"
    )


def score_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw post text, accounting for case, punctuation, emoticons, contractions and idioms."""
    return _compute_raw_scores(Inputs(spark, data_dir))


def score_raw_idioms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw post text using the idioms table, applying emphasis and negation to idioms."""
    inputs = Inputs(spark, data_dir)
    return _compute_raw_scores(inputs, inputs.table("idioms"))


def preprocessing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stop word removal and lemmatisation affect scores in each subreddit."""
    inputs = Inputs(spark, data_dir)
    scorer = shared.build_scorer(inputs)
    scored_posts = scorer.score(
        _run_preprocessing(inputs, inputs.texts("posts")), F.col("letters"), "plain"
    )
    scored_posts = scorer.score_words(
        scored_posts, text.tokenize_on_spaces(F.col("lemma_text")), "processed"
    )
    return compare_scores(
        latest_fetch(scored_posts, "id"), "subreddit", "plain", "processed"
    )


def sentiment_drivers(
    spark: SparkSession, data_dir: str, per_polarity: int = 10
) -> DataFrame:
    """List the most frequent positive and negative lexicon words per asset and period."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.texts("posts")
    assets = inputs.table("assets")
    lexicon = inputs.table("lexicon")
    return wording.find_top_lexicon_words(
        posts, assets, inputs.periods, lexicon, per_polarity
    )


def approx_unscored_words(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find frequent words that are missing from both the lexicon and the word lists."""
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.table("lexicon")
    word_lists = inputs.table("word_lists")
    vocabulary = lexicon.select("token").union(word_lists.select("token"))
    posts = shared.current_posts(inputs)
    return wording.find_frequent_unknown_words(
        posts, text.normalize_post_text(), vocabulary, one_in
    )


def learn_market_lexicon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_deviations: float = wording.MAX_DEVIATIONS,
) -> DataFrame:
    """Learn word valences from price moves after posts, to adapt the lexicon to market slang.

    Returns the statistics for every word. Adopted words are written to `market_lexicon`, which can
    replace the `lexicon` table. It is fitted on these prices, so evaluate it on later data.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    learned_valences = wording.learn_valences(
        inputs.texts("posts"),
        inputs.table("assets"),
        shared.load_all_prices(inputs),
        inputs.table("lexicon"),
        inputs.table("word_lists"),
        max_deviations=max_deviations,
    )
    word_stats = outputs.store("word_evidence", learned_valences)
    outputs.store(
        "market_lexicon", word_stats.filter("adopted").select("token", "valence")
    )
    return word_stats

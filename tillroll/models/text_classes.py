"""Text classification of product names and staff notes, trained on manually labelled examples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import fix_spelling, keyword_category, strip, words
from tillroll.models.labels import data_split, get_latest_labels, product_categories
from tillroll.operators.groups import with_group_totals
from tillroll.operators.joins import Lookup
from tillroll.settings import TEXT_RULES, TextRules
from tillroll.workspace import checkpoint_with_metrics

# Scores are fixed-point integers at this scale, so their sums do not depend on row order.
SCORE_SCALE = 1e9


def tokenize_with_trigrams(text: Column | str) -> Column:
    """Tokenize text into words and their character trigrams, which make matching robust to typos."""

    def tokenize_word(word: Column) -> Column:
        padded = F.concat(F.lit("<"), word, F.lit(">"))
        return F.array_append(F.regexp_extract_all(padded, F.lit("(?=(...))")), padded)

    return F.flatten(F.transform(words(text), tokenize_word))


def predict_categories(df: DataFrame, key: str, terms: Column) -> DataFrame:
    """Add a ``predicted_category`` based on each row's terms, trained on the ``given_category`` of the 'train' rows.

    The model is complement naive Bayes (Rennie et al., 2003), which handles small training sets and class imbalance.
    It is stored as a sparse table of term-category pairs, so it scales to any number of either. A row with no known
    terms gets the category with the highest term count. The prediction is null only if there are no training rows.
    """
    train_label = F.when(F.col("data_split") == "train", F.col("given_category"))
    checkpointed, label_metrics = checkpoint_with_metrics(df, first=F.min(train_label))
    doc_terms = checkpointed.select(
        key,
        train_label.alias("category"),
        F.explode(F.array_distinct(terms)).alias("term"),
    )
    term_counts, term_metrics = checkpoint_with_metrics(
        doc_terms.dropna().groupBy("term", "category").count(), pairs=F.count("*")
    )
    if not term_metrics["pairs"]:
        return checkpointed.withColumn(
            "predicted_category", F.lit(label_metrics["first"]).cast("string")
        )

    category_sizes, size_metrics = checkpoint_with_metrics(
        term_counts.groupBy("category").agg(F.sum("count").alias("size")),
        all=F.sum("size"),
        smallest=F.min(F.struct("size", "category")).category,
        largest=F.max(F.struct("size", "category")).category,
    )
    weights, vocab_size = _term_weights(
        term_counts, term_metrics["pairs"], size_metrics["smallest"]
    )
    per_term = _to_fixed_point(
        F.log(size_metrics["all"] - F.col("size") + vocab_size)
    ).alias("per_term")

    doc_weights = weights.join(doc_terms.drop("category"), "inner").groupBy(
        key, "category"
    )
    doc_weights = doc_weights.agg(
        F.sum("gain").alias("gain"), F.count_if("counts_term").alias("known")
    )
    scored = Lookup.of(category_sizes.select("category", per_term), "category").join(
        doc_weights
    )
    score = F.col("gain") + F.max("known").over(Window.partitionBy(key)) * F.col(
        "per_term"
    )
    best = (
        scored.withColumn("loss", -score)
        .groupBy(key)
        .agg(F.min(F.struct("loss", "category")).alias("best"))
    )
    prediction = F.coalesce("best.category", F.lit(size_metrics["largest"])).alias(
        "predicted_category"
    )
    return checkpointed.join(best, key, "left").select(*df.columns, prediction)


def _term_weights(
    term_counts: DataFrame, num_pairs: int, smallest_category: str
) -> tuple[Lookup, int]:
    """Return a lookup of each term's weight in the categories where it occurs, and the vocabulary size.

    Among categories that share no terms with a document, the smallest scores highest. It therefore gets a zero-weight
    row for every term, and the other categories need no such rows.
    """
    with_totals = with_group_totals(term_counts, "term", num_pairs, all=F.sum("count"))
    weight = _to_fixed_point(F.log1p("all") - F.log1p(F.col("all") - F.col("count")))
    weights = with_totals.select(
        "term", "category", weight.alias("gain"), F.lit(False).alias("counts_term")
    )
    vocab = term_counts.select("term").distinct()
    return (
        Lookup.of(
            weights.union(
                vocab.select("term", *map(F.lit, (smallest_category, 0, True)))
            ),
            "term",
        ),
        vocab.count(),
    )


def _to_fixed_point(score: Column) -> Column:
    return F.round(score * SCORE_SCALE).cast("bigint")


def classify_products(catalog: DataFrame, product_labels: DataFrame) -> DataFrame:
    """Return each stock code with its lexicographically first description, label (if any) and predicted category."""
    products = catalog.groupBy("stock_code").agg(
        F.min("description").alias("description")
    )
    labels = product_categories(product_labels)
    df = (
        products.join(labels, "stock_code", "left")
        .withColumn("data_split", data_split("label_id"))
        .drop("label_id")
    )
    return predict_categories(df, "stock_code", words("description"))


def classify_notes(
    notes: DataFrame, note_labels: DataFrame, rules: TextRules = TEXT_RULES
) -> DataFrame:
    """Return each ledger note and labelled note with its label (if any), keyword category and predicted category."""
    cleaned_labels = note_labels.withColumn(
        "description", fix_spelling(strip("note_text"), rules)
    )
    df = (
        notes.select("description", F.lit(True).alias("in_ledger"))
        .join(
            get_latest_labels(cleaned_labels, "description", "note_id"),
            "description",
            "full",
        )
        .fillna({"in_ledger": False})
        .withColumns(
            {
                "data_split": data_split("note_id"),
                "keyword_category": keyword_category("description", rules),
            }
        )
        .drop("note_id")
    )
    return predict_categories(df, "description", tokenize_with_trigrams("description"))

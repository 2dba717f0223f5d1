"""Classify addresses as contracts or personal wallets from their transfer behaviour."""

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    current_timestamp,
    lit,
    log1p,
    lower,
    max_by,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_date,
    when,
)

from transfermart.functions.clock import day_of
from transfermart.models.events import EVENT_ORDER, PARTIES, explode_parties
from transfermart.models.labels import CONTRACT, WALLET, unambiguous_address_kinds
from transfermart.operators.pick import keep_first
from transfermart.schemas import TRANSFER_KEY
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Split on the last hex digit of the address for a deterministic 25% holdout set.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")

# Distinct counts are exact up to 2^10 and accurate to about 3% above that.
SKETCH_BITS = 10

MODELS = TableSpec(
    "address_kind_models",
    """
    model_path string,
    trained_at timestamp,
    held_out_contracts bigint,
    held_out_wallets bigint,
    held_out_accuracy double,
    held_out_auc double
    """,
    key=("model_path",),
)


def build_address_features(transfers: DataFrame) -> DataFrame:
    """Return one row of behavioural features for each address that appears in `transfers`."""
    # Include the parties in the deduplication key so conflicting duplicates don't drop an address.
    projected = transfers.select(*TRANSFER_KEY, *PARTIES, "token_address", *EVENT_ORDER)
    legs = explode_parties(
        keep_first(projected, [*TRANSFER_KEY, *PARTIES], EVENT_ORDER)
    )
    is_sender = col("sends")
    counterparty = col("counterparty")
    distinct_cols = {
        "receivers": when(is_sender, counterparty),
        "senders": when(~is_sender, counterparty),
        "transactions": col("transaction_hash"),
        "tokens": lower("token_address"),
        "chains": col("blockchain"),
        "days": unix_date(day_of("block_timestamp")),
    }
    counts = legs.groupBy("address").agg(
        count_if(is_sender).alias("sent"),
        count_if(~is_sender).alias("received"),
        *(
            _distinct_count(column).alias(name)
            for name, column in distinct_cols.items()
        ),
    )
    leg_count = col("sent") + col("received")
    return counts.select(
        "address",
        *(
            log1p(name).alias(f"log_{name}")
            for name in ("sent", "received", *distinct_cols)
        ),
        (col("sent") / leg_count).alias("sent_share"),
        # Contracts tend to both receive and send tokens within a single transaction.
        (log1p(leg_count) - log1p("transactions")).alias("legs_per_transaction"),
        (log1p("sent") - log1p("receivers")).alias("sent_per_receiver"),
        (log1p("received") - log1p("senders")).alias("received_per_sender"),
    )


def _distinct_count(column: Column) -> Column:
    """Count distinct values in bounded memory with a Theta sketch (exact at low cardinality)."""
    return theta_sketch_estimate(theta_sketch_agg(column, SKETCH_BITS))


def train(
    warehouse: Warehouse, features: DataFrame, labels: DataFrame
) -> PipelineModel:
    """Fit and save a classifier on the labelled addresses outside the holdout set.

    The model's path and holdout metrics are appended to the `MODELS` table.
    """
    feature_cols = [name for name in features.columns if name != "address"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4),
        ]
    )
    # One all-zero example per class acts as a prior, so training succeeds even without labels.
    prior = warehouse.spark.range(0, 2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        *(lit(0.0).alias(name) for name in feature_cols),
    )
    label = (col("kind") == CONTRACT).cast("double").alias("label")
    address_labels = unambiguous_address_kinds(labels).select("address", label)
    with Scratch(warehouse.spark) as scratch:
        labelled = scratch.pin(features.join(address_labels, "address"))
        training_set = (
            labelled.filter(~_is_holdout()).drop("address").unionByName(prior)
        )
        path = warehouse.location("models", "address_kind", uuid.uuid4().hex)
        pipeline.fit(training_set).save(path)
        # Evaluate and return the reloaded model. The fitted one references its training data and
        # session, which would be serialized into every scoring task.
        model = PipelineModel.load(path)
        metrics = _evaluate_model(model, labelled.filter(_is_holdout()))
        model_record = warehouse.table(MODELS).append(
            metrics.withColumns(
                {"model_path": lit(path), "trained_at": current_timestamp()}
            )
        )
    logger.info("trained %s", model_record.first().asDict())
    return model


def load_latest_model(warehouse: Warehouse) -> PipelineModel:
    """Load the most recently saved model to score new addresses without retraining."""
    path = (
        warehouse.read(MODELS.name).agg(max_by("model_path", "trained_at")).first()[0]
    )
    return PipelineModel.load(path)


def classify(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each address with its probability of being a contract and its predicted kind."""
    score = vector_to_array(col("probability"))[1]
    scored = model.transform(features).select(
        "address", _is_holdout().alias("held_out"), score.alias("dapp_score")
    )
    kind = when(col("dapp_score") >= 0.5, CONTRACT).otherwise(WALLET)
    return scored.withColumn("predicted_kind", kind)


def _is_holdout() -> Column:
    return substring("address", -1, 1).isin(*HOLDOUT_SUFFIXES)


def _evaluate_model(model: PipelineModel, holdout_set: DataFrame) -> DataFrame:
    """Compute class counts, accuracy and ROC AUC. AUC is null unless both classes are present."""
    predictions = model.transform(holdout_set)
    label = col("label")
    auc = BinaryClassificationEvaluator().evaluate(predictions)
    return predictions.agg(
        count_if(label == 1).alias("held_out_contracts"),
        count_if(label == 0).alias("held_out_wallets"),
        avg((col("prediction") == label).cast("double")).alias("held_out_accuracy"),
        when(F.min(label) < F.max(label), auc).alias("held_out_auc"),
    )


def address_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the manual labels and classify every address as a contract or wallet."""
    features = Scratch(spark).pin(
        build_address_features(read_source(spark, data_dir, "token_transfers"))
    )
    model = train(
        Warehouse.fresh(spark), features, read_source(spark, data_dir, "address_labels")
    )
    return classify(model, features)

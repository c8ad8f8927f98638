"""Classifiers for decoys, valuable machines and true matches.

All three are random forests. The features are heavy-tailed counts and amounts with outliers, which trees handle
without scaling, and training needs only a few passes over the data. Ids are never used as features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, create_local_df, union_by_name
from decoytrail.functions.features import attributes
from decoytrail.operators.graph import explode_endpoints
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.topology import with_neighbor_similarity
from decoytrail.schemas import ATTRIBUTES, INTEGER_ATTRIBUTES
from decoytrail.settings import SEED

CONNECTIVITY_FEATURES = {
    "n_edges": "count(*)",
    "n_in": "count_if(NOT is_outgoing)",
    "n_out": "count_if(is_outgoing)",
    "n_loops": "count_if(is_outgoing AND neighbor = id)",
    "mean_cost": "avg(cost)",
}
VALUE_FEATURES = (*INTEGER_ATTRIBUTES, "stored_value")
DECOY_FEATURES = (*ATTRIBUTES, *CONNECTIVITY_FEATURES)
PAIR_FEATURES = (
    "score",
    "n_equal",
    "n_common",
    "n_union",
    "neighbor_score",
    *(f"same_{name}" for name in ATTRIBUTES),
)

RANDOM_FOREST_PARAMS = {"numTrees": 16, "maxDepth": 6, "featureSubsetStrategy": "0.5"}
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Ids divisible by this value are held out of training, so that models can be evaluated on unseen nodes.
HOLDOUT_MODULUS = 5


def with_holdout_flag(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Add a ``held_out`` flag derived from the id, so a machine is in the same split in every snapshot."""
    return df.selectExpr("*", f"{id_column} % {HOLDOUT_MODULUS} = 0 AS held_out")


def with_connectivity_features(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``CONNECTIVITY_FEATURES`` columns, filled with 0 for nodes without edges."""
    features = aggregate(explode_endpoints(edges), ["id"], **CONNECTIVITY_FEATURES)
    return nodes.join(features, "id", "left").fillna(0, list(CONNECTIVITY_FEATURES))


def with_pair_features(
    pairs: DataFrame,
    observed_nodes: DataFrame,
    base_nodes: DataFrame,
    observed_edges: DataFrame,
    base_edges: DataFrame,
) -> DataFrame:
    """Add the ``PAIR_FEATURES`` columns to each pair: per-attribute equality and neighbor similarity."""
    enriched_pairs = with_neighbor_similarity(pairs, observed_edges, base_edges)
    for side, nodes in (("obs", observed_nodes), ("base", base_nodes)):
        enriched_pairs = skew_safe_join(
            enriched_pairs,
            nodes.select("id", attributes()).toDF(f"{side}_id", side),
            [f"{side}_id"],
        )
    return (
        enriched_pairs.selectExpr(
            "*",
            *(f"int(obs.{name} = base.{name}) AS same_{name}" for name in ATTRIBUTES),
        )
        .selectExpr(
            "*", f"{' + '.join(f'same_{name}' for name in ATTRIBUTES)} AS n_equal"
        )
        .drop("obs", "base")
    )


@dataclass(frozen=True)
class Classifier:
    """A trained binary classifier that predicts the probability of a boolean label."""

    model: PipelineModel

    @classmethod
    def train(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        seed: int = SEED,
    ) -> "Classifier":
        """Fit a model that predicts ``label_col`` from ``feature_cols``, excluding ``held_out`` rows."""
        feature_exprs = _numeric_feature_exprs(feature_cols)
        examples = df.filter("NOT held_out").selectExpr(
            *feature_exprs.values(), f"double({label_col}) AS label", "1D AS weight"
        )
        # A weak prior of one low-weight example per class lets the model fit even with a missing class or no data.
        prior = create_local_df(
            df.sparkSession, [(0.0, 1e-3), (1.0, 1e-3)], "label DOUBLE, weight DOUBLE"
        )
        train_df = (
            union_by_name(examples, prior)
            .fillna(0)
            .withMetadata("label", BINARY_LABEL_METADATA)
        )
        forest = RandomForestClassifier(
            **RANDOM_FOREST_PARAMS,
            weightCol="weight",
            probabilityCol="chances",
            seed=seed,
        )
        assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
        # Copying drops the training summary, which references the session and cannot be serialized to tasks.
        return cls(Pipeline(stages=[assembler, forest]).fit(train_df).copy())

    @classmethod
    def load(cls, path: str) -> "Classifier":
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, output: str) -> str:
        """Save the model to ``<output>/model`` and return that path."""
        path = f"{output}/model"
        self.model.save(path)
        return path

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column to ``df``, which must contain the model's feature columns."""
        feature_cols = [
            name.removeprefix("input_") for name in self.model.stages[0].getInputCols()
        ]
        scored = self.model.transform(
            df.selectExpr("*", *_numeric_feature_exprs(feature_cols).values())
        )
        return scored.select(
            *df.columns, vector_to_array("chances")[1].alias("probability")
        )


def _numeric_feature_exprs(feature_cols: Sequence[str]) -> dict[str, str]:
    """Build SQL that casts each feature to a finite double, keyed by alias. Clamping preserves value order."""
    return {
        f"input_{name}": f"greatest(least(double({name}), 1E300D), -1E300D) AS input_{name}"
        for name in feature_cols
    }

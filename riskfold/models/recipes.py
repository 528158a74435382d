"""Recipes that pair each classifier with its preprocessing and class balancing."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from riskfold.choices import validate_choices
from riskfold.columns import CATEGORICAL_COLUMNS
from riskfold.models.linear import LogisticRegression
from riskfold.models.naive_bayes import BernoulliNB, ComplementNB, GaussianNB
from riskfold.models.network import NeuralNetwork
from riskfold.models.svm import LANDMARKS, KernelSVM
from riskfold.models.tree import DecisionTree
from riskfold.models.tree_bins import BINS
from riskfold.operators.cleaning import MissingValueImputer
from riskfold.operators.encoding import CategoryEncoder
from riskfold.operators.features import TreeFeatures
from riskfold.operators.oversampling import oversample
from riskfold.operators.scaling import (
    Binarizer,
    MinMaxScaler,
    RobustScaler,
    StandardScaler,
)
from riskfold.operators.selection import (
    MutualInformationSelector,
    LabelCorrelationSelector,
    RedundancyFilter,
)
from riskfold.operators.steps import FittedStep, Step
from riskfold.runtime import SEED

TREE, REGRESSION, SVM, NETWORK, NAIVE_BAYES = MODEL_NAMES = (
    "arvore_de_decisao",
    "regressao_logistica",
    "svm",
    "rede_neural",
    "naive_bayes",
)
NAIVE_BAYES_VARIANTS = ("gaussian", "bernoulli", "complement")

AUDIT_HIDDEN_UNITS = 64


@dataclass(frozen=True)
class Recipe:
    """Preprocessing steps and a classifier. Optional oversampling runs between them, during fitting only."""

    preparation: tuple[Step | FittedStep, ...]
    classifier: Step
    oversampled: bool = False
    seed: int = SEED

    def prepare(self, df: DataFrame) -> tuple[PipelineModel, DataFrame]:
        """Fit the preprocessing pipeline on ``df`` and return it with the classifier's training data."""
        preprocessor = Pipeline(stages=list(self.preparation)).fit(df)
        prepared_df = preprocessor.transform(df)
        return preprocessor, (
            oversample(prepared_df, self.seed) if self.oversampled else prepared_df
        )

    def fit(self, df: DataFrame) -> PipelineModel:
        """Fit the preprocessing steps and classifier on ``df`` and return a model that adds a ``score`` column."""
        preprocessor, train_df = self.prepare(df)
        return PipelineModel([*preprocessor.stages, self.classifier.fit(train_df)])

    @property
    def settings(self) -> dict:
        """The classifier's class name and settings, in the format that a hyperparameter search reports."""
        return {"classifier": type(self.classifier).__name__, **asdict(self.classifier)}

    def with_settings(self, settings: str | Mapping | None) -> "Recipe":
        """Return a copy of the recipe with the given classifier settings overridden and the rest unchanged.

        ``settings`` is a mapping or JSON string: a search's ``best_settings``, or any of the classifier's fields.
        """
        overrides = dict(
            json.loads(settings) if isinstance(settings, str) else settings or {}
        )
        classifier_name = type(self.classifier).__name__
        validate_choices(
            "classifier",
            [classifier_name],
            overrides.pop("classifier", classifier_name),
        )
        if isinstance(self.classifier, DecisionTree):
            tree_overrides = {
                name: overrides.pop(name)
                for name in vars(self.classifier.settings)
                if name in overrides
            }
            overrides["settings"] = replace(
                self.classifier.settings,
                **overrides.get("settings", {}) | tree_overrides
            )
        validate_choices(
            "setting", [field.name for field in fields(self.classifier)], *overrides
        )
        return replace(self, classifier=replace(self.classifier, **overrides))


def tree_recipe(seed: int = SEED, n_bins: int = BINS) -> Recipe:
    """Build a pruned tree recipe on the 21 most informative of 30 features, with oversampling and class weights."""
    steps = CategoryEncoder(), TreeFeatures(), MutualInformationSelector()
    return Recipe(steps, DecisionTree(seed=seed, n_bins=n_bins), True, seed)


def regression_recipe() -> Recipe:
    """Build a sparse, class-balanced logistic regression recipe on standardised features."""
    return Recipe((CategoryEncoder(), StandardScaler()), LogisticRegression())


def svm_recipe(seed: int = SEED, n_landmarks: int = LANDMARKS) -> Recipe:
    """Build an RBF-kernel SVM recipe with feature selection by label correlation, followed by robust scaling."""
    steps = CategoryEncoder(), LabelCorrelationSelector(), RobustScaler()
    return Recipe(steps, KernelSVM(n_landmarks=n_landmarks, seed=seed))


def network_recipe(seed: int = SEED, scale_inputs: bool = True) -> Recipe:
    """Build a neural network recipe with one hidden layer. Gradient descent performs poorly on unscaled counts."""
    scaling_steps = (StandardScaler(),) if scale_inputs else ()
    return Recipe((CategoryEncoder(), *scaling_steps), NeuralNetwork(seed=seed))


def naive_bayes_recipe(variant: str = "complement", seed: int = SEED) -> Recipe:
    """Build a Naive Bayes recipe with oversampling and the preprocessing that the variant's assumptions require."""
    validate_choices("Naive Bayes variant", NAIVE_BAYES_VARIANTS, variant)
    steps, classifier = {
        "gaussian": ((RedundancyFilter(), StandardScaler()), GaussianNB()),
        "bernoulli": ((RedundancyFilter(), Binarizer()), BernoulliNB()),
        "complement": ((MinMaxScaler(),), ComplementNB()),
    }[variant]
    return Recipe(steps, classifier, True, seed)


def audit_selection_steps() -> tuple[Step, ...]:
    """Return the steps that all audit models share before scaling: imputation, encoding and feature selection."""
    return (
        MissingValueImputer("mode", (*CATEGORICAL_COLUMNS, "qt_inscrito_total")),
        CategoryEncoder(),
        LabelCorrelationSelector(),
    )


def audit_recipes(
    fit_df: DataFrame,
    seed: int = SEED,
    n_bins: int = BINS,
    n_landmarks: int = LANDMARKS,
) -> dict[str, Recipe]:
    """Build audit recipes for the five classifiers, fitting their shared preprocessing once on ``fit_df``."""
    *selection_steps, scaler = (
        Pipeline(stages=[*audit_selection_steps(), StandardScaler()]).fit(fit_df).stages
    )
    shared_steps = *selection_steps, scaler
    return {
        TREE: Recipe(shared_steps, DecisionTree(seed=seed, n_bins=n_bins)),
        REGRESSION: Recipe(shared_steps, LogisticRegression()),
        SVM: Recipe(shared_steps, KernelSVM(n_landmarks=n_landmarks, seed=seed)),
        NETWORK: Recipe(shared_steps, NeuralNetwork(AUDIT_HIDDEN_UNITS, seed=seed)),
        NAIVE_BAYES: Recipe(
            (*selection_steps, MinMaxScaler()), ComplementNB(), True, seed
        ),
    }

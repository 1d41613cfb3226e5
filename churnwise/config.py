"""Settings shared by the operators, as frozen dataclasses with defaults."""

from __future__ import annotations

from dataclasses import dataclass, field

ID_COLUMN = "customerID"
TARGET_COLUMN = "Churn"
POSITIVE_LABEL = "Yes"
NEGATIVE_LABEL = "No"

# Profile columns of a customer export, in export order (between id and target).
PROFILE_COLUMNS = (
    "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges",
)
EXPORT_COLUMNS = (ID_COLUMN, *PROFILE_COLUMNS, TARGET_COLUMN)

# Service columns counted by TotalServices, and the values that mean "takes it".
SERVICE_COLUMNS = (
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies",
)
SERVICE_ACTIVE_VALUES = ("Yes", "DSL", "Fiber optic")
PREMIUM_COLUMNS = ("OnlineSecurity", "OnlineBackup", "TechSupport")

# Right-closed tenure bands in months: upper edges and their labels; above the
# last edge (or unknown) is OVER_LAST_BAND.
TENURE_EDGES = (12, 24, 48, 72)
TENURE_LABELS = ("0-1yr", "1-2yr", "2-4yr", "4-6yr")
OVER_LAST_BAND = "6+yr"
HIGH_VALUE_MONTHLY = 70.0

# Deployed model names, in the order that breaks ties between them.
MODEL_ORDER = ("logistic_regression", "random_forest", "gbt_classifier")

# Retention actions recommended at a leave probability of at least one half.
RETENTION_ACTIONS = (
    "Offer loyalty discount or contract upgrade",
    "Assign dedicated customer success manager",
    "Proactively resolve any open support tickets",
)
ACTION_THRESHOLD = 0.5

# Defaults that complete a partial scoring profile.
PROFILE_DEFAULTS = {
    "Contract": "Month-to-month",
    "InternetService": "DSL",
    "SeniorCitizen": 0,
    "gender": "Male",
    "PhoneService": "Yes",
    "PaperlessBilling": "Yes",
    "PaymentMethod": "Electronic check",
    "Partner": "No",
    "Dependents": "No",
    "MultipleLines": "No",
    "OnlineSecurity": "No",
    "OnlineBackup": "No",
    "DeviceProtection": "No",
    "TechSupport": "No",
    "StreamingTV": "No",
    "StreamingMovies": "No",
}


@dataclass(frozen=True)
class RiskTiers:
    """Leave-probability cut-offs; both boundaries are inclusive."""

    high: float = 0.7
    medium: float = 0.4


@dataclass(frozen=True)
class CampaignEconomics:
    """Money terms of a retention campaign that contacts predicted leavers."""

    lifetime_value: float = 1000.0
    contact_cost: float = 100.0
    success_rate: float = 0.30


@dataclass(frozen=True)
class SplitSettings:
    train_ratio: float = 0.8
    seed: int = 42


@dataclass(frozen=True)
class LogisticSettings:
    max_iter: int = 200
    reg_param: float = 0.01
    elastic_net: float = 0.0
    weighted: bool = True


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 150
    max_depth: int = 10
    min_instances_per_node: int = 2
    feature_subset: str = "sqrt"
    seed: int = 42


@dataclass(frozen=True)
class BoostingSettings:
    max_iter: int = 100
    max_depth: int = 5
    step_size: float = 0.1
    subsample: float = 0.8
    seed: int = 42


@dataclass(frozen=True)
class ModelSettings:
    logistic: LogisticSettings = field(default_factory=LogisticSettings)
    forest: ForestSettings = field(default_factory=ForestSettings)
    boosting: BoostingSettings = field(default_factory=BoostingSettings)


@dataclass(frozen=True)
class TuningGrids:
    """Cross-validation grids, in grid order."""

    folds: int = 5
    seed: int = 42
    logistic_reg: tuple = (0.001, 0.01, 0.1)
    logistic_l1_share: tuple = (0.0, 0.5, 1.0)
    forest_trees: tuple = (100, 150, 200)
    forest_depth: tuple = (5, 10, 15)
    boosting_rounds: tuple = (50, 100, 150)
    boosting_depth: tuple = (3, 5, 7)
    boosting_step: tuple = (0.05, 0.1, 0.2)

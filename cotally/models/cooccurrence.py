"""Item co-occurrence recommendation model."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from cotally.models.base import TableModel
from cotally.operators.cooccurrence import build_cooccurrence_matrix
from cotally.operators.ratings import count_users_per_item
from cotally.operators.scoring import LIST_LENGTH, top_items
from cotally.plans.scratch import materialize


@dataclass(frozen=True)
class CooccurrenceModel(TableModel):
    """Holds the rated user-item pairs, their co-occurrence matrix and the user count per item."""

    pairs: DataFrame
    matrix: DataFrame
    audiences: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame) -> Self:
        """Build the model from the output of `aggregate_rating_pairs`."""
        pairs = materialize(pairs)
        return cls(
            pairs,
            materialize(build_cooccurrence_matrix(pairs)),
            count_users_per_item(pairs),
        )

    def top_items(self, n: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top n unrated items: `user_id`, `rank`, `item_id`, `score`."""
        return top_items(self.pairs, self.matrix, n)

"""The feeding rules as a user function over two stores.

``zooAnimals`` holds the latest cap of each animal of a zoo, ``animalCaloriesCount``
what it has eaten.  A parcel goes whole to the zoo's first animal (or, by first fit,
to the first with room) if that keeps the animal within its cap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from operator import attrgetter

from pyspark.sql import Row

from keyflow.functions import folds
from keyflow.streaming.stores import Store, StoreFunction, StoreSpec

CAPS, FILLS = "zooAnimals", "animalCaloriesCount"


class Feeder(StoreFunction):
    """Takes member changes and parcels, told apart by ``kind``, and gives a row per parcel.

    A row starts with the parcel's ``carried`` columns (names and types of two or more), then
    the fed animal, its fill and the status.  A record of another kind passes through with its
    ``reason`` as status.
    """

    stores = {CAPS: StoreSpec("animal_id long", "max_calories long"), FILLS: StoreSpec("animal_id long", "fill long")}

    def __init__(self, carried: str, strategy: str = "first") -> None:
        self.output = f"{carried}, animal_id long, fill long, status string"
        self.carried = attrgetter(*[column.split()[0] for column in carried.split(",")])
        self.strategy = strategy

    def init(self, stores: Mapping[str, Store]) -> None:
        self.caps, self.fills = stores[CAPS], stores[FILLS]

    def seed(self, row: Row) -> None:
        for store, value in ((self.caps, row.max_calories), (self.fills, row.fill)):
            if value is not None:
                store.put(row.animal_id, value)

    def process(self, row: Row) -> Sequence[tuple]:
        kind = row.kind
        if kind == folds.KIND_PARCEL:
            return (self.carried(row) + self.feed(row.calories),)
        if kind == folds.KIND_MEMBER:
            self.caps.put(row.animal_id, row.max_calories)
            return ()
        return (self.carried(row) + (-1, 0, row.reason),)

    def feed(self, amount: int) -> tuple[int, int, str]:
        decision = -1, 0, folds.NO_MEMBER
        for animal in self.caps.keys():
            decision = folds.decide(animal, amount, self.fills.get(animal, 0), self.caps.get(animal))
            if decision[2] == folds.ACCEPTED:
                self.fills.put(animal, decision[1])
                break
            if self.strategy != "first_fit":
                break
        return decision

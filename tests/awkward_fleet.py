"""A small synthetic fleet dataset covering the edge cases found in real exports."""

import random
from datetime import datetime, timedelta

from tests.support import at_hour
from wearline.schema import COMPONENTS, ERROR_CODES

TEST_RIG_ID = 1
LARGE_ID = 2**53 + 1
_EDGE_CASE_CATEGORIES = [
    None,
    "",
    " comp1",
    "COMP2",
    "comp7",
    "comp１",
    "error1 ",
    'comp3: belt, "worn"',
    "😀",
    "￮",
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate unordered rows for every table, keyed by table name."""
    rng = random.Random(seed)
    hours_by_machine = {
        # The test rig's readings span the whole year and include a high-frequency burst of several per second.
        TEST_RIG_ID: [
            *range(60),
            *(30 + n / 14_400 for n in range(1, 150)),
            *range(5_790, 5_900),
            *range(8_700, 8_800),
        ],
        2: [n for n in range(1_560, 1_660) if n % 17],
        3: [*range(4_380, 4_460), *range(7_250, 7_380)],
        4: range(100, 170),
        5: range(7_400, 7_470),
        6: range(5_900, 5_960),
        7: [12],
        8: range(200, 240),
        -9: range(300, 340),
        LARGE_ID: range(2_000, 2_070),
    }

    def generate_sensor_values(machine_id: int) -> list[float | None]:
        values = [
            round(rng.gauss(mean, mean / 25), 2) for mean in (230, 1_460, 6.4, 5.2)
        ]
        random_draw = rng.random()
        if random_draw < 0.012:
            values[rng.randrange(4)] = rng.choice([None, float("nan")])
        elif random_draw < 0.03:
            values[rng.randrange(4)] *= 3
        if machine_id == 4:
            values[2] = 6.1
        if machine_id == 8:
            values[3] = None
        return values

    telemetry = [
        (at_hour(hour), machine_id, *generate_sensor_values(machine_id))
        for machine_id, hours in hours_by_machine.items()
        for hour in hours
    ]

    def generate_events(
        machine_ids: list[int],
        valid_categories: tuple[str, ...],
        timestamps_per_machine: int,
    ) -> list[tuple]:
        rows = []
        for machine_id in machine_ids:
            for _ in range(timestamps_per_machine):
                timestamp = at_hour(
                    int(rng.choice(list(hours_by_machine.get(machine_id, [50]))))
                    + rng.choice([0, 0, 0, 0, -12, 24, -336])
                )
                rows += [
                    (
                        timestamp,
                        machine_id,
                        rng.choice(
                            valid_categories
                            if rng.random() < 0.75
                            else _EDGE_CASE_CATEGORIES
                        ),
                    )
                    for _ in range(rng.choice([1, 1, 2, 3]))
                ]
            rows.append((None, machine_id, valid_categories[0]))
        return rows

    failures = generate_events(
        [TEST_RIG_ID, TEST_RIG_ID, 2, 3, LARGE_ID, 99], COMPONENTS, 3
    ) + [(None, 6, "comp1")]
    errors = generate_events(
        [TEST_RIG_ID, TEST_RIG_ID, 2, 3, 5, LARGE_ID, -9], ERROR_CODES, 5
    )
    errors += [
        (timestamp - timedelta(hours=rng.choice([0, 5, 24, 25])), machine_id, "error2")
        for timestamp, machine_id, _ in failures
        if timestamp
    ]
    maintenance = (
        generate_events([TEST_RIG_ID, 2, 3, 4, 5, LARGE_ID], COMPONENTS, 3)
        + failures[::2]
    )
    maintenance += [
        (
            datetime(2014, 6, 1, 6) + timedelta(hours=117 * n + n * n),
            TEST_RIG_ID,
            "comp1",
        )
        for n in range(45)
    ]

    def add_duplicates_and_shuffle(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 15) + [rows[0]] * 20
        rng.shuffle(rows)
        return rows

    return {
        "telemetry": add_duplicates_and_shuffle(telemetry),
        "failure_log": add_duplicates_and_shuffle(failures),
        "error_log": add_duplicates_and_shuffle(errors),
        "maint_log": add_duplicates_and_shuffle(maintenance),
        "machines": [
            (TEST_RIG_ID, "model4", 12),
            (2, "model3", 7),
            (3, "model4", 15),
            (4, "model4", 9),
            (5, "Model3", 7),
            (6, None, 4),
            (7, "model3", None),
            (8, "model12", 2**31 - 1),
            (10, "model1", 0),
            (LARGE_ID, "model3", 10),
        ],
        "cohort_rules": [
            (5, "model3", 7, 10),
            (-9, "model4", 0, 20),
            (6, "model2", 0, 30),
            (2, "model4", 12, 12),
        ],
    }

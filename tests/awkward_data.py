"""Small test tables covering edge cases. All data, including the corrupted text, is synthetic."""

import functools
import itertools
import random
from datetime import datetime, timedelta

from tests.support import make_binary_samples

NAN, INF = float("nan"), float("inf")
WIDTH = 10_003
MODELS = ["naive_bayes", "random_forest", "linear_svm", "perceptron"]
EDGE_CASE_MODEL_NAMES = ["Zeta", 'odd, "quoted"', "éclair", "", "\U0001f600", "Ａ"]
GRID = {
    "naive_bayes": ("smoothing", [1.0, 0.01, 100.0, 10000.0]),
    "random_forest": ("max_depth", [5.0, 2.0, 8.0]),
    "linear_svm": ("penalty", [0.0, 0.1]),
    "perceptron": ("max_iterations", [100.0, 20.0]),
}
VALID_CELLS = ["1.2e1", " 2.5 ", "+3", "4.", ".5", "-0", "-0.0e5", "1E-400", "007"]
INVALID_CELLS = [
    "NA",
    "NaN",
    "inf",
    "Infinity",
    "3f",
    "3d",
    "0x1p3",
    "",
    " ",
    "1e",
    ".",
    "1 2",
    "--1",
    "1e999",
]
INVALID_CELLS += ["\t1", "1_0", "٣", "1.2.3", "e5", "+"]


@functools.cache
def awkward_tables():
    rng = random.Random(7)
    feature_names = [f"mz{index}.5" for index in range(WIDTH - 2)] + ["class", 'µ "x"']
    return {
        "spectra_columns": list(enumerate([*feature_names, "Class"]))[::-1],
        "spectra_lines": _generate_spectra(rng),
        "specimens": _generate_specimens(),
        "upload_lines": _generate_uploads(rng),
        "param_grid": [
            (model, idx, param_name, value)
            for model, (param_name, values) in GRID.items()
            for idx, value in enumerate(values)
        ],
        **_generate_logs(rng, feature_names),
    }


def _generate_spectra(rng):
    def make_line(class_name, *first_cells):
        weights = [12, 2, 1, 1] if class_name == "rare" else [12, 1, 1, 2]
        cells = rng.choices(
            ["0", "1", "2.5", "0.25"], weights, k=WIDTH - len(first_cells)
        )
        return ",".join([*first_cells, *cells, class_name])

    lines = [
        make_line("stray", "-1"),
        make_line(""),
        make_line("rare"),
        make_line("rare"),
        make_line("common"),
    ]
    lines += [
        make_line("common", cell) for cell in VALID_CELLS + INVALID_CELLS + ['"1"']
    ]
    lines += [make_line("rare") for _ in range(5)] + [
        make_line(name) for name in ("Rare", "rare ", "rare\r", "NA")
    ]
    lines += [
        "",
        ",",
        lines[2],
        make_line("common") + ",",
        make_line("", "-1"),
        make_line("common", "-1", "NA"),
    ]
    lines += [",".join(["0"] * WIDTH + ["common"])]
    return [(3 * index - 5, text) for index, text in enumerate(lines)][::-1]


def _generate_specimens():
    rows = make_binary_samples(90, 64)
    valid_features = rows[0][2]
    edge_case_features = [
        None,
        [],
        valid_features[:-1],
        [*valid_features, 1.0],
        [0.0] * 64,
        [-0.0, *valid_features[1:]],
        [None] * 64,
    ]
    edge_case_features += [
        [1.0, -1.0, value, *valid_features[3:]]
        for value in (None, NAN, INF, -INF, -2.0)
    ]
    edge_cases = itertools.product(
        ["sick", "healthy", None, "", "Sick", "sick "],
        [valid_features, *edge_case_features],
    )
    rows += [
        (1000 + index, class_name, features)
        for index, (class_name, features) in enumerate(edge_cases)
    ]
    rows += [
        (-9, "stray", [-1.0] * 64),
        (-8, None, valid_features),
        (-7, "", valid_features),
        (2**62, "healthy", valid_features),
    ]
    return rows[::-1]


def _generate_uploads(rng):
    def make_lines(n_rows, template="{a},{b},{name}", classes=("yes", "no")):
        return [
            template.format(
                a=rng.randint(0, 5) + 5 * (n % 2), b=rng.randint(0, 9), name=name
            )
            for n, name in zip(range(n_rows), itertools.cycle(classes))
        ]

    files = [
        [
            "a,b,Class",
            *make_lines(400),
            "a,b,Class",
            "1,2",
            '1,2,"cut',
            "1,2,3,4",
            "NA,2,yes",
            "1,2,NA",
            "1,2,",
        ],
        [
            "",
            "",
            'Class,"x, y","say ""hi"""',
            "",
            *make_lines(12, '{name},"{a}", {b}', ('"b, ""c"""', "陽性")),
        ],
        ["a,Class,a", *make_lines(10, "{a},{name},{b}", ("1.0", "1"))],
        ["only,Class", *make_lines(14, "{a},{name}")],
        ["a,b,Class", *make_lines(10, "0,7,{name}")],
        ["a,b,Class", *make_lines(10), "-1,2,yes"],
        ["a,b,Class", *make_lines(10), "-1,NA,yes", "-1,2,"],
        ["a,b,Class", *make_lines(9)],
        ["a,b,Class", *make_lines(30, classes=("é", "é", "É"))],
        ["a,b,Class", *make_lines(60, classes=[f"id{n}" for n in range(60)])],
        ["a,b,Class", *make_lines(6, classes=("same",))],
        ["a,b,Class", *(f"{cell},1,yes" for cell in VALID_CELLS + INVALID_CELLS)],
        [
            "i,d,s,e,big,Class",
            f" +1 ,1,1,,{'9' * 400},x",
            '-2,2.5,NA ,NaN,1,""',
            '"3",1e3,2,NA,2,"NA"',
        ],
        [
            "a,b,Class",
            '1,2,ye"s',
            '1,2,"yes"x',
            '1,2, "yes"',
            '1,"2,yes',
            '"1,5",2,yes',
            '1,2,"""',
            " ",
            ",,",
        ],
        ["a,b,Class"],
        ["", ""],
        ["Class", "yes", "no"],
        ["a,b,class", *make_lines(10)],
        ["a,b, Class", *make_lines(10)],
        ["Class,b,Class", *make_lines(10)],
        ['a,"b,Class', *make_lines(10)],
        [",,Class", *make_lines(10)],
    ]
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines)
    ]
    rows += rng.sample(rows, 60) + [rows[5]] * 300
    rng.shuffle(rows)
    return rows


def _generate_logs(rng, feature_names):
    # This time falls in New York's DST gap, which exposes any conversion through the session time zone.
    start = datetime(2024, 3, 10, 2, 30, 0, 750_000)
    delays = [
        timedelta(hours=hours) for hours in (0, 0, 0, 21.4999, 21.5, 24, 24.0001, 200)
    ]
    runs, draws, fits, predictions = [], [], [], []
    for run_id in range(1, 9):
        models = (
            MODELS + EDGE_CASE_MODEL_NAMES
            if run_id == 2
            else MODELS[: 4 if run_id < 7 else 2]
        )
        feature_counts = {1: [10], 2: [50], 3: [0, 10, 50, 100, 500, 1000]}.get(
            run_id, [10, 50]
        )
        if run_id != 8:
            n_workers = rng.choice([None, 2, 4])
            runs.append(
                (
                    run_id,
                    start,
                    None,
                    n_workers,
                    3,
                    2,
                    [*feature_counts, None, feature_counts[0]],
                    [None, *models, models[0]],
                )
            )
        for n_features in feature_counts:
            names = rng.sample(feature_names, n_features)
            edge_case_lists = [
                None,
                [],
                [None],
                [*names[1:], None],
                names[1:] + names[-1:],
                ["Class", ' "a",\r\nb\\ '],
            ]
            seconds = rng.choice([None, NAN, INF, -INF, 1 / 3, 1e-7])
            if run_id != 6:
                draws.append(
                    (
                        run_id,
                        n_features,
                        [names, *edge_case_lists][len(draws) % 7],
                        seconds,
                        0.1,
                        start,
                    )
                )
            for repeat_no, model, param_idx, fold_no in itertools.product(
                range(2), models, (0, 1, 7), range(3)
            ):
                if rng.random() < (0.6 if param_idx else 0.07) and run_id != 1:
                    continue
                fit_key = (run_id, n_features, repeat_no, model, param_idx, fold_no)
                durations = [1.0, 2.0, 2.0, rng.random() * 9] + [
                    None,
                    NAN,
                    INF,
                    -1.0,
                    0.0,
                ] * (run_id % 2 == 0)
                fits.append(
                    (*fit_key, start, rng.choice(durations), start + rng.choice(delays))
                )
                for row_id in rng.sample(
                    range(5 * fold_no, 5 * fold_no + 5 + run_id % 2), rng.randint(1, 5)
                ):
                    logged_at = start + rng.choice(delays) * (run_id != 7)
                    predictions.append(
                        (*fit_key, row_id, *_generate_prediction(rng, 1), logged_at)
                    )

    fits += [
        (1, 10, repeat, "naive_bayes", 0, fold, start, 1.0, start)
        for repeat, fold in [(2, 0), (0, 3), (-1, 0)]
    ]
    runs += [
        (20, start, "silent.csv", 1, 5, 2, [10], MODELS),
        (21, start, None, 1, 5, 2, [], MODELS),
    ]
    runs += [
        (22, start, None, 1, -2, -3, [10], MODELS),
        (23, start, None, 1, 5, 2, [10], [None]),
    ]
    predictions += [
        (9, 10, 0, "perceptron", 0, 0, row_id, *_generate_prediction(rng, 4), start)
        for row_id in range(2500)
    ]
    predictions += [
        (9, 10, 0, "linear_svm", 0, 0, n, n % 2, 0.0, 0.0, 1.0, start)
        for n in range(900)
    ]
    predictions += [(10, 10, 0, "perceptron", 0, 0, 0, 1.0, 0.0, 1.0, 1.0, start)] * 900
    predictions += [
        (
            11,
            10,
            0,
            "perceptron",
            0,
            0,
            0,
            None,
            0.0,
            1.0,
            1.0,
            start + timedelta(weeks=4),
        )
    ]
    tables = {"feature_draws": draws, "fit_log": fits, "fold_predictions": predictions}
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 5)
        rng.shuffle(rows)
    return tables | {"study_runs": runs}


def _generate_prediction(rng, decimals):
    """Return a random `(label, raw_0, raw_1, prediction)`. About one in twelve is invalid."""
    label = rng.randint(0, 1)
    raw_0 = round(rng.gauss(0, 0.3), decimals)
    raw_1 = round(rng.gauss(label / 3, 0.3), decimals)
    values = [
        float(label),
        raw_0,
        raw_1 + rng.choice([0, 1e-9, -1e-9]),
        float(raw_1 > raw_0),
    ]
    if rng.random() < 0.1:
        values[rng.randrange(4)] = rng.choice([None, NAN, INF, -INF, 2.0, -1.0])
    return values

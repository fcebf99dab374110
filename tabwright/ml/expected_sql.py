"""Reference DuckDB SQL that scores a stored linear model by joining the weights table."""

from collections.abc import Sequence


def linear_terms_sql(
    relation: str,
    model_name: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> str:
    """Return SQL that computes the linear ``term`` per ``rid`` and ``feature`` of ``relation``."""
    unpivot_sql = " UNION ALL ".join(
        [
            *(
                f"SELECT rid, '{name}', {name}::DOUBLE, NULL FROM {relation}"
                for name in numeric_cols
            ),
            *(
                f"SELECT rid, '{name}', NULL, {name} FROM {relation}"
                for name in categorical_cols
            ),
        ]
    )
    return f"""
    SELECT rid, c.feature,
           coalesce(sum(weight * if(category IS NULL, x, (category = word)::INT)), 0) AS term
    FROM ({unpivot_sql}) c(rid, feature, x, word)
    LEFT JOIN model_weights w ON w.feature = c.feature AND model_name = '{model_name}'
    GROUP BY ALL
    """


def intercept(model_name: str) -> str:
    return f"""(
    SELECT sum(weight) FROM model_weights WHERE model_name = '{model_name}' AND feature = 'intercept'
    )"""


def linear_scores_sql(
    query: str,
    model_name: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> str:
    """Return SQL that adds ``logit`` and ``probability`` to each row of ``query``."""
    return f"""
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({query})),
    logits AS (
        SELECT rid, {intercept(model_name)} + sum(term) AS logit
        FROM ({linear_terms_sql("numbered", model_name, numeric_cols, categorical_cols)}) GROUP BY rid
    )
    SELECT * EXCLUDE (rid), 1 / (1 + exp(least(-logit, 700))) AS probability
    FROM numbered JOIN logits USING (rid)
    """

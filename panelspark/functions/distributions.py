"""SQL expressions for tail probabilities, using the Commons Math library bundled with Spark."""

from __future__ import annotations

MIN_P_VALUE = 1e-12

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _call_special_function(function: str, *arguments: str) -> str:
    class_name, method = function.split(".")
    all_not_null = " AND ".join(f"({argument}) IS NOT NULL" for argument in arguments)
    double_args = ", ".join(f"double({argument})" for argument in arguments)
    call = f"java_method('{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}', '{method}', {double_args})"
    return f"CASE WHEN {all_not_null} THEN double({call}) END"


def f_upper_tail(statistic: str, df_between: str, df_within: str) -> str:
    """Return the upper-tail p-value of an F statistic."""
    beta_x = f"({df_within}) / (({df_within}) + ({df_between}) * ({statistic}))"
    return _call_special_function(
        "Beta.regularizedBeta", beta_x, f"({df_within}) / 2", f"({df_between}) / 2"
    )


def t_two_sided(statistic: str, degrees_of_freedom: str) -> str:
    """Return the two-sided p-value of a t statistic."""
    return f_upper_tail(f"pow({statistic}, 2)", "1", degrees_of_freedom)


def normal_two_sided(z: str) -> str:
    """Return twice the upper-tail probability of the standard normal distribution, capped at 1."""
    return (
        f"IF(({z}) < 0, 1D, {_call_special_function('Erf.erfc', f'({z}) / sqrt(2)')})"
    )


def zero_small_p_value(p_value: str) -> str:
    """Report p-values below ``MIN_P_VALUE`` as 0, since their digits are not meaningful."""
    return f"IF({p_value} < {MIN_P_VALUE}, 0D, {p_value})"

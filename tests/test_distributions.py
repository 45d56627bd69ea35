import numpy as np

from scorelake.functions.distributions import chi2_upper, normal_two_sided, shapiro_wilk, student_two_sided


def test_published_tail_values():
    assert abs(student_two_sided(2.0, 10) - 0.07339) < 1e-4
    assert abs(student_two_sided(2.228, 10) - 0.05) < 1e-3
    assert abs(chi2_upper(3.841, 1) - 0.05) < 1e-3
    assert abs(chi2_upper(10.0, 4) - 0.04043) < 1e-4
    assert abs(normal_two_sided(1.959964) - 0.05) < 1e-6


def test_shapiro_wilk_separates_normal_from_skewed():
    rng = np.random.default_rng(0)
    _, p_norm = shapiro_wilk(rng.normal(size=200))
    _, p_exp = shapiro_wilk(rng.exponential(size=200))
    assert p_norm > 0.05 and p_exp < 1e-4
    assert np.isnan(shapiro_wilk([1.0, 1.0, 1.0])[0])

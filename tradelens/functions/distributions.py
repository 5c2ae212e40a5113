"""Distribution functions as Spark column expressions.

Spark SQL has no normal, Student-t or binomial distribution functions; these
call the special functions of Apache Commons Math, which ships with Spark, via
``reflect``. They are meant for aggregated rows (one per key). The normal
quantile, which some results need for every row, is plain arithmetic.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _call(cls: str, method: str, *args: Column) -> Column:
    """A static double function of Commons Math; null when an argument is null."""
    present = F.lit(True)
    for a in args:
        present = present & a.isNotNull()
    call = F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")
    return F.when(present, call)


def erfc(x: Column) -> Column:
    return _call(_ERF, "erfc", x)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularised incomplete beta function."""
    return _call(_BETA, "regularizedBeta", x, a, b)


def normal_two_sided_p(z: Column) -> Column:
    """2·(1 - Φ(|z|)) = erfc(|z| / √2)."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


# Wichura's rational approximation of the normal quantile (AS 241, 16 digits): numerator and denominator,
# from the constant term up, for the middle, the tails and the far tails.
MIDDLE = ([3.3871328727963666080, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
           45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727],
          [1.0, 42.313330701600911252, 687.18700749205790830, 5394.1960214247511077,
           21213.794301586595867, 39307.895800092710610, 28729.085735721942674, 5226.4952788528545610])
TAILS = ([1.42343711074968357734, 4.63033784615654529590, 5.76949722146069140550, 3.64784832476320460504,
          1.27045825245236838258, 0.241780725177450611770, 0.0227238449892691845833, 7.74545014278341407640e-4],
         [1.0, 2.05319162663775882187, 1.67638483018380384940, 0.689767334985100004550,
          0.148103976427480074590, 0.0151986665636164571966, 5.47593808499534494600e-4, 1.05075007164441684324e-9])
FAR_TAILS = ([6.65790464350110377720, 5.46378491116411436990, 1.78482653991729133580, 0.296560571828504891230,
              0.0265321895265761230930, 0.00124266094738807843860, 2.71155556874348757815e-5, 2.01033439929228813265e-7],
             [1.0, 0.599832206555887937690, 0.136929880922735805310, 0.0148753612908506148525,
              7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15])


def _ratio(x: Column, both: tuple[list[float], list[float]]) -> Column:
    top, bottom = (reduce(lambda a, c: a * x + c, reversed(terms[:-1]), F.lit(terms[-1])) for terms in both)
    return top / bottom


def normal_ppf(p: Column) -> Column:
    """Φ⁻¹(p) for 0 < p < 1, as plain arithmetic on the column."""
    q = p - 0.5
    r = F.sqrt(-F.ln(F.least(p, 1 - p)))
    tail = F.when(r <= 5, _ratio(r - 1.6, TAILS)).otherwise(_ratio(r - 5, FAR_TAILS))
    return F.when(F.abs(q) <= 0.425, q * _ratio(0.180625 - q * q, MIDDLE)).otherwise(F.signum(q) * tail)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student-t tail: I(ν / (ν + t²); ν/2, 1/2)."""
    return regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5))


def binom_cdf_half(k: Column, n: Column) -> Column:
    """P(X <= k) for X ~ Binomial(n, 1/2), 0 <= k < n: I_{1/2}(n - k, k + 1)."""
    return F.when(k >= n, F.lit(1.0)).otherwise(regularized_beta(F.lit(0.5), n - k, k + 1))

"""Near-earth SGP4 orbit propagation as staged Spark column expressions.

The model follows the published Spacetrack Report #3 (Hoots and Roehrich,
1980) as revised by Vallado et al., "Revisiting Spacetrack Report #3"
(AIAA 2006-6753), with WGS-72 constants.  Only the near-earth branch is
computed; element sets with a period of 225 minutes or more are flagged.

Each stage is one ``withColumns`` call whose inputs are the named outputs
of earlier stages.  Catalyst keeps the stages as separate projections
(the intermediate values are reused several times, so it will not inline
them), the whole chain compiles into one code-generated stage and no
Python runs per row.  Apply a reliable checkpoint before filtering on the
outputs: pushing a filter through the stages would inline every stage.

Status codes: 0 success, 1 mean eccentricity out of range, 2 mean motion
not positive, 4 semi-latus rectum negative, 6 position inside the earth,
10 element lines invalid, 11 deep-space period (not computed).  A nonzero
status leaves the state columns null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-72 gravity model, the constants the element sets are fitted with.
MU_KM3_S2 = 398600.8
EARTH_RADIUS_KM = 6378.135
J2 = 0.001082616
J3 = -0.00000253881
J4 = -0.00000165597
J3OJ2 = J3 / J2
XKE = 60.0 / math.sqrt(EARTH_RADIUS_KM ** 3 / MU_KM3_S2)
VKM_PER_SEC = EARTH_RADIUS_KM * XKE / 60.0
X2O3 = 2.0 / 3.0
TWO_PI = 2.0 * math.pi
DEG2RAD = math.pi / 180.0
MINUTES_PER_DAY = 1440.0
REV_PER_DAY_TO_RAD_PER_MIN = TWO_PI / MINUTES_PER_DAY
SS = 78.0 / EARTH_RADIUS_KM + 1.0
QZMS2T = ((120.0 - 78.0) / EARTH_RADIUS_KM) ** 4
DEEP_SPACE_PERIOD_MIN = 225.0
KEPLER_ITERATIONS = 10

STATUS_OK = 0
STATUS_ECCENTRICITY = 1
STATUS_MEAN_MOTION = 2
STATUS_SEMI_LATUS = 4
STATUS_DECAYED = 6
STATUS_INVALID = 10
STATUS_DEEP_SPACE = 11

# Per-set constants and inputs that the time-dependent stages read.
_PROPAGATION_INPUTS = (
    "t", "ok_in", "deep", "ecco", "inclo", "nodeo", "argpo", "mo", "bstar", "cosio", "sinio",
    "no_unkozai", "con41", "x1mth2", "x7thm1", "isimp", "eta", "cc1", "cc4", "cc5",
    "mdot", "argpdot", "nodedot", "nodecf", "t2cof", "omgcof", "xmcof", "delmo", "sinmao",
    "xlcof", "aycof", "d2", "d3", "d4", "t3cof", "t4cof", "t5cof",
)

STATE_COLUMNS = ["x_km", "y_km", "z_km", "vx_km_s", "vy_km_s", "vz_km_s"]


def _lit(v: float) -> Column:
    return F.lit(float(v))


def _div(a: Column, b: Column) -> Column:
    """Division that yields null on a zero divisor instead of failing."""
    return F.try_divide(a, b)


class _Stages:
    """Adds named stage columns under a private prefix."""

    def __init__(self, df: DataFrame, prefix: str):
        self.df = df
        self.prefix = prefix
        self.names: list[str] = []

    def __call__(self, name: str) -> Column:
        return F.col(self.prefix + name)

    def add(self, **exprs: Column) -> None:
        self.df = self.df.withColumns({self.prefix + k: v for k, v in exprs.items()})
        self.names.extend(self.prefix + k for k in exprs if self.prefix + k not in self.names)

    def keep(self, *live: str) -> None:
        """Drop every stage column except ``live`` to keep projections narrow."""
        wanted = {self.prefix + n for n in live}
        dead = [n for n in self.names if n not in wanted]
        self.df = self.df.drop(*dead)
        self.names = [n for n in self.names if n in wanted]


def propagate(
    df: DataFrame,
    *,
    mean_motion_rev_day: str,
    eccentricity: str,
    inclination_deg: str,
    raan_deg: str,
    argp_deg: str,
    mean_anomaly_deg: str,
    bstar: str,
    valid: str,
    tsince_min: Column,
    out_prefix: str = "",
) -> DataFrame:
    """Add the TEME state at ``tsince_min`` minutes after each set's epoch.

    The element columns are named by the keyword arguments; ``valid`` is a
    boolean column saying whether the element lines decoded cleanly.  Adds
    ``{out_prefix}x_km`` ... ``{out_prefix}vz_km_s`` and
    ``{out_prefix}status``.
    """
    s = _Stages(df, f"_sg_{out_prefix}")
    c = F.col

    # Inputs in model units (radians, radians per minute).
    s.add(
        no_kozai=c(mean_motion_rev_day) * _lit(REV_PER_DAY_TO_RAD_PER_MIN),
        ecco=c(eccentricity),
        inclo=c(inclination_deg) * _lit(DEG2RAD),
        nodeo=c(raan_deg) * _lit(DEG2RAD),
        argpo=c(argp_deg) * _lit(DEG2RAD),
        mo=c(mean_anomaly_deg) * _lit(DEG2RAD),
        bstar=c(bstar),
        t=tsince_min.cast("double"),
        ok_in=F.coalesce(c(valid), F.lit(False)),
    )
    # Recover the Brouwer mean motion from the Kozai mean motion.
    s.add(
        eccsq=s("ecco") * s("ecco"),
        cosio=F.cos(s("inclo")),
        sinio=F.sin(s("inclo")),
        ak=F.pow(_div(_lit(XKE), s("no_kozai")), _lit(X2O3)),
    )
    s.add(omeosq=_lit(1.0) - s("eccsq"), cosio2=s("cosio") * s("cosio"))
    s.add(rteosq=F.sqrt(s("omeosq")))
    s.add(d1=_div(_lit(0.75 * J2) * (_lit(3.0) * s("cosio2") - _lit(1.0)), s("rteosq") * s("omeosq")))
    s.add(del1=_div(s("d1"), s("ak") * s("ak")))
    s.add(adel=s("ak") * (_lit(1.0) - s("del1") * s("del1") - s("del1")
                          * (_lit(1.0 / 3.0) + _lit(134.0) * s("del1") * s("del1") / _lit(81.0))))
    s.add(del2=_div(s("d1"), s("adel") * s("adel")))
    s.add(no_unkozai=_div(s("no_kozai"), _lit(1.0) + s("del2")))
    s.add(ao=F.pow(_div(_lit(XKE), s("no_unkozai")), _lit(X2O3)))
    s.add(
        po=s("ao") * s("omeosq"),
        con42=_lit(1.0) - _lit(5.0) * s("cosio2"),
        rp=s("ao") * (_lit(1.0) - s("ecco")),
        x1mth2=_lit(1.0) - s("cosio2"),
        cosio4=s("cosio2") * s("cosio2"),
        x7thm1=_lit(7.0) * s("cosio2") - _lit(1.0),
        deep=_div(_lit(TWO_PI), s("no_unkozai")) >= _lit(DEEP_SPACE_PERIOD_MIN),
    )
    s.add(
        con41=-s("con42") - s("cosio2") - s("cosio2"),
        posq=s("po") * s("po"),
        isimp=s("rp") < _lit(220.0 / EARTH_RADIUS_KM + 1.0),
        perige=(s("rp") - _lit(1.0)) * _lit(EARTH_RADIUS_KM),
    )
    # Atmosphere parameters, altered for perigees below 156 km.
    s.add(
        sfour_km=F.when(s("perige") < _lit(98.0), _lit(20.0))
        .when(s("perige") < _lit(156.0), s("perige") - _lit(78.0)),
        pinvsq=_div(_lit(1.0), s("posq")),
    )
    s.add(qz=_div(_lit(120.0) - s("sfour_km"), _lit(EARTH_RADIUS_KM)))
    s.add(
        qzms24=F.when(s("sfour_km").isNull(), _lit(QZMS2T))
        .otherwise(s("qz") * s("qz") * s("qz") * s("qz")),
        sfour=F.when(s("sfour_km").isNull(), _lit(SS))
        .otherwise(s("sfour_km") / _lit(EARTH_RADIUS_KM) + _lit(1.0)),
    )
    s.add(tsi=_div(_lit(1.0), s("ao") - s("sfour")))
    s.add(eta=s("ao") * s("ecco") * s("tsi"))
    s.add(
        etasq=s("eta") * s("eta"),
        eeta=s("ecco") * s("eta"),
        coef=s("qzms24") * F.pow(s("tsi"), _lit(4.0)),
    )
    s.add(psisq=F.abs(_lit(1.0) - s("etasq")))
    s.add(coef1=_div(s("coef"), F.pow(s("psisq"), _lit(3.5))))
    s.add(
        cc2=s("coef1") * s("no_unkozai") * (
            s("ao") * (_lit(1.0) + _lit(1.5) * s("etasq") + s("eeta") * (_lit(4.0) + s("etasq")))
            + _div(_lit(0.375 * J2) * s("tsi"), s("psisq")) * s("con41")
            * (_lit(8.0) + _lit(3.0) * s("etasq") * (_lit(8.0) + s("etasq")))
        ),
        cc3=F.when(
            s("ecco") > _lit(1.0e-4),
            _div(_lit(-2.0) * s("coef") * s("tsi") * _lit(J3OJ2) * s("no_unkozai") * s("sinio"), s("ecco")),
        ).otherwise(_lit(0.0)),
        cc4=_lit(2.0) * s("no_unkozai") * s("coef1") * s("ao") * s("omeosq") * (
            s("eta") * (_lit(2.0) + _lit(0.5) * s("etasq"))
            + s("ecco") * (_lit(0.5) + _lit(2.0) * s("etasq"))
            - _div(_lit(J2) * s("tsi"), s("ao") * s("psisq")) * (
                _lit(-3.0) * s("con41") * (_lit(1.0) - _lit(2.0) * s("eeta")
                                           + s("etasq") * (_lit(1.5) - _lit(0.5) * s("eeta")))
                + _lit(0.75) * s("x1mth2") * (_lit(2.0) * s("etasq") - s("eeta") * (_lit(1.0) + s("etasq")))
                * F.cos(_lit(2.0) * s("argpo"))
            )
        ),
        cc5=_lit(2.0) * s("coef1") * s("ao") * s("omeosq") * (
            _lit(1.0) + _lit(2.75) * (s("etasq") + s("eeta")) + s("eeta") * s("etasq")
        ),
        temp1=_lit(1.5 * J2) * s("pinvsq") * s("no_unkozai"),
        temp3=_lit(-0.46875 * J4) * s("pinvsq") * s("pinvsq") * s("no_unkozai"),
        delmotemp=_lit(1.0) + s("eta") * F.cos(s("mo")),
        sinmao=F.sin(s("mo")),
        xlcof=F.when(
            F.abs(s("cosio") + _lit(1.0)) > _lit(1.5e-12),
            _lit(-0.25 * J3OJ2) * s("sinio") * (_lit(3.0) + _lit(5.0) * s("cosio")) / (_lit(1.0) + s("cosio")),
        ).otherwise(_lit(-0.25 * J3OJ2) * s("sinio") * (_lit(3.0) + _lit(5.0) * s("cosio")) / _lit(1.5e-12)),
        aycof=_lit(-0.5 * J3OJ2) * s("sinio"),
    )
    s.add(
        cc1=s("bstar") * s("cc2"),
        temp2=_lit(0.5) * s("temp1") * _lit(J2) * s("pinvsq"),
        xhdot1=-s("temp1") * s("cosio"),
        omgcof=s("bstar") * s("cc3") * F.cos(s("argpo")),
        xmcof=F.when(s("ecco") > _lit(1.0e-4),
                     _div(_lit(-X2O3) * s("coef") * s("bstar"), s("eeta"))).otherwise(_lit(0.0)),
        delmo=s("delmotemp") * s("delmotemp") * s("delmotemp"),
    )
    s.add(
        mdot=s("no_unkozai") + _lit(0.5) * s("temp1") * s("rteosq") * s("con41")
        + _lit(0.0625) * s("temp2") * s("rteosq")
        * (_lit(13.0) - _lit(78.0) * s("cosio2") + _lit(137.0) * s("cosio4")),
        argpdot=_lit(-0.5) * s("temp1") * s("con42")
        + _lit(0.0625) * s("temp2") * (_lit(7.0) - _lit(114.0) * s("cosio2") + _lit(395.0) * s("cosio4"))
        + s("temp3") * (_lit(3.0) - _lit(36.0) * s("cosio2") + _lit(49.0) * s("cosio4")),
        nodedot=s("xhdot1") + (
            _lit(0.5) * s("temp2") * (_lit(4.0) - _lit(19.0) * s("cosio2"))
            + _lit(2.0) * s("temp3") * (_lit(3.0) - _lit(7.0) * s("cosio2"))
        ) * s("cosio"),
        nodecf=_lit(3.5) * s("omeosq") * s("xhdot1") * s("cc1"),
        t2cof=_lit(1.5) * s("cc1"),
        cc1sq=s("cc1") * s("cc1"),
    )
    # Higher-order drag terms, unused for perigees below 220 km.
    s.add(d2=_lit(4.0) * s("ao") * s("tsi") * s("cc1sq"))
    s.add(tempd=s("d2") * s("tsi") * s("cc1") / _lit(3.0))
    s.add(
        d3=(_lit(17.0) * s("ao") + s("sfour")) * s("tempd"),
        d4=_lit(0.5) * s("tempd") * s("ao") * s("tsi") * (_lit(221.0) * s("ao") + _lit(31.0) * s("sfour")) * s("cc1"),
        t3cof=s("d2") + _lit(2.0) * s("cc1sq"),
    )
    s.add(
        t4cof=_lit(0.25) * (_lit(3.0) * s("d3") + s("cc1") * (_lit(12.0) * s("d2") + _lit(10.0) * s("cc1sq"))),
        t5cof=_lit(0.2) * (
            _lit(3.0) * s("d4") + _lit(12.0) * s("cc1") * s("d3") + _lit(6.0) * s("d2") * s("d2")
            + _lit(15.0) * s("cc1sq") * (_lit(2.0) * s("d2") + s("cc1sq"))
        ),
    )

    s.keep(*_PROPAGATION_INPUTS)

    # Secular gravity and atmospheric drag.
    t = s("t")
    s.add(
        xmdf=s("mo") + s("mdot") * t,
        argpdf=s("argpo") + s("argpdot") * t,
        nodedf=s("nodeo") + s("nodedot") * t,
        t2=t * t,
    )
    s.add(
        nodem0=s("nodedf") + s("nodecf") * s("t2"),
        tempa0=_lit(1.0) - s("cc1") * t,
        tempe0=s("bstar") * s("cc4") * t,
        templ0=s("t2cof") * s("t2"),
        delomg=s("omgcof") * t,
        delmtemp=_lit(1.0) + s("eta") * F.cos(s("xmdf")),
        t3=s("t2") * t,
    )
    s.add(
        delm=s("xmcof") * (s("delmtemp") * s("delmtemp") * s("delmtemp") - s("delmo")),
        t4=s("t3") * t,
    )
    s.add(dtemp=s("delomg") + s("delm"))
    s.add(
        mm0=F.when(s("isimp"), s("xmdf")).otherwise(s("xmdf") + s("dtemp")),
        argpm=F.when(s("isimp"), s("argpdf")).otherwise(s("argpdf") - s("dtemp")),
        tempa=F.when(s("isimp"), s("tempa0")).otherwise(
            s("tempa0") - s("d2") * s("t2") - s("d3") * s("t3") - s("d4") * s("t4")),
        templ=F.when(s("isimp"), s("templ0")).otherwise(
            s("templ0") + s("t3cof") * s("t3") + s("t4") * (s("t4cof") + t * s("t5cof"))),
    )
    s.add(
        tempe=F.when(s("isimp"), s("tempe0")).otherwise(
            s("tempe0") + s("bstar") * s("cc5") * (F.sin(s("mm0")) - s("sinmao"))),
        am=F.pow(_div(_lit(XKE), s("no_unkozai")), _lit(X2O3)) * s("tempa") * s("tempa"),
    )
    s.add(
        nm=_div(_lit(XKE), F.pow(s("am"), _lit(1.5))),
        em0=s("ecco") - s("tempe"),
    )
    s.add(
        em=F.when(s("em0") < _lit(1.0e-6), _lit(1.0e-6)).otherwise(s("em0")),
        mm1=s("mm0") + s("no_unkozai") * s("templ"),
    )
    s.add(xlm=s("mm1") + s("argpm") + s("nodem0"))
    s.add(
        nodep=s("nodem0") % _lit(TWO_PI),
        argpp=s("argpm") % _lit(TWO_PI),
        xlm2=s("xlm") % _lit(TWO_PI),
    )
    s.add(mp=(s("xlm2") - s("argpp") - s("nodep")) % _lit(TWO_PI))

    s.keep(*_PROPAGATION_INPUTS, "am", "nm", "em", "em0", "nodep", "argpp", "mp")

    # Long-period periodics.
    s.add(
        axnl=s("em") * F.cos(s("argpp")),
        tmpl=_div(_lit(1.0), s("am") * (_lit(1.0) - s("em") * s("em"))),
    )
    s.add(
        aynl=s("em") * F.sin(s("argpp")) + s("tmpl") * s("aycof"),
        xl=s("mp") + s("argpp") + s("nodep") + s("tmpl") * s("xlcof") * s("axnl"),
    )

    # Kepler's equation: at most ten Newton steps, each capped at 0.95 rad.
    s.add(u=(s("xl") - s("nodep")) % _lit(TWO_PI))
    s.add(eo1_0=s("u"), tem5_0=_lit(9999.9), sin_0=F.lit(None).cast("double"),
          cos_0=F.lit(None).cast("double"))
    for k in range(1, KEPLER_ITERATIONS + 1):
        p = k - 1
        active = F.abs(s(f"tem5_{p}")) >= _lit(1.0e-12)
        s.add(sn=F.sin(s(f"eo1_{p}")), cs=F.cos(s(f"eo1_{p}")))
        s.add(step=_div(
            s("u") - s("aynl") * s("cs") + s("axnl") * s("sn") - s(f"eo1_{p}"),
            _lit(1.0) - s("cs") * s("axnl") - s("sn") * s("aynl"),
        ))
        stepc = (F.when(s("step") >= _lit(0.95), _lit(0.95))
                 .when(s("step") <= _lit(-0.95), _lit(-0.95)).otherwise(s("step")))
        s.add(**{
            f"eo1_{k}": F.when(active, s(f"eo1_{p}") + stepc).otherwise(s(f"eo1_{p}")),
            f"tem5_{k}": F.when(active, stepc).otherwise(s(f"tem5_{p}")),
            f"sin_{k}": F.when(active, s("sn")).otherwise(s(f"sin_{p}")),
            f"cos_{k}": F.when(active, s("cs")).otherwise(s(f"cos_{p}")),
        })
        s.keep(*_PROPAGATION_INPUTS, "am", "nm", "em0", "axnl", "aynl", "u", "nodep",
               f"eo1_{k}", f"tem5_{k}", f"sin_{k}", f"cos_{k}")
    sineo1 = s(f"sin_{KEPLER_ITERATIONS}")
    coseo1 = s(f"cos_{KEPLER_ITERATIONS}")

    # Short-period preliminaries.
    s.add(
        ecose=s("axnl") * coseo1 + s("aynl") * sineo1,
        esine=s("axnl") * sineo1 - s("aynl") * coseo1,
        el2=s("axnl") * s("axnl") + s("aynl") * s("aynl"),
    )
    s.add(pl=s("am") * (_lit(1.0) - s("el2")), rl=s("am") * (_lit(1.0) - s("ecose")))
    s.add(
        rdotl=_div(F.sqrt(s("am")) * s("esine"), s("rl")),
        rvdotl=_div(F.sqrt(s("pl")), s("rl")),
        betal=F.sqrt(_lit(1.0) - s("el2")),
        amrl=_div(s("am"), s("rl")),
    )
    s.add(tmpb=_div(s("esine"), _lit(1.0) + s("betal")))
    s.add(
        sinu=s("amrl") * (sineo1 - s("aynl") - s("axnl") * s("tmpb")),
        cosu=s("amrl") * (coseo1 - s("axnl") + s("aynl") * s("tmpb")),
        tmpc=_div(_lit(1.0), s("pl")),
    )
    s.add(
        su0=F.atan2(s("sinu"), s("cosu")),
        sin2u=(s("cosu") + s("cosu")) * s("sinu"),
        cos2u=_lit(1.0) - _lit(2.0) * s("sinu") * s("sinu"),
        tp1=_lit(0.5 * J2) * s("tmpc"),
    )
    s.add(tp2=s("tp1") * s("tmpc"))
    # Short-period periodics.
    s.add(
        mrt=s("rl") * (_lit(1.0) - _lit(1.5) * s("tp2") * s("betal") * s("con41"))
        + _lit(0.5) * s("tp1") * s("x1mth2") * s("cos2u"),
        su=s("su0") - _lit(0.25) * s("tp2") * s("x7thm1") * s("sin2u"),
        xnode=s("nodep") + _lit(1.5) * s("tp2") * s("cosio") * s("sin2u"),
        xinc=s("inclo") + _lit(1.5) * s("tp2") * s("cosio") * s("sinio") * s("cos2u"),
        mvt=s("rdotl") - s("nm") * s("tp1") * s("x1mth2") * s("sin2u") / _lit(XKE),
        rvdot=s("rvdotl") + s("nm") * s("tp1") * (s("x1mth2") * s("cos2u") + _lit(1.5) * s("con41")) / _lit(XKE),
    )
    # Orientation vectors.
    s.add(
        sinsu=F.sin(s("su")), cossu=F.cos(s("su")),
        snod=F.sin(s("xnode")), cnod=F.cos(s("xnode")),
        sini=F.sin(s("xinc")), cosi=F.cos(s("xinc")),
    )
    s.add(xmx=-s("snod") * s("cosi"), xmy=s("cnod") * s("cosi"))
    s.add(
        ux=s("xmx") * s("sinsu") + s("cnod") * s("cossu"),
        uy=s("xmy") * s("sinsu") + s("snod") * s("cossu"),
        uz=s("sini") * s("sinsu"),
        vx=s("xmx") * s("cossu") - s("cnod") * s("sinsu"),
        vy=s("xmy") * s("cossu") - s("snod") * s("sinsu"),
        vz=s("sini") * s("cossu"),
    )
    status = (
        F.when(~s("ok_in"), F.lit(STATUS_INVALID))
        .when(F.coalesce(s("deep"), F.lit(False)), F.lit(STATUS_DEEP_SPACE))
        .when(F.coalesce(s("no_unkozai") <= _lit(0.0), F.lit(True)) | F.isnan(s("no_unkozai")),
              F.lit(STATUS_MEAN_MOTION))
        .when(F.coalesce((s("em0") >= _lit(1.0)) | (s("em0") < _lit(-0.001)) | F.isnan(s("em0")), F.lit(True)),
              F.lit(STATUS_ECCENTRICITY))
        .when(F.coalesce(s("pl") < _lit(0.0), F.lit(True)) | F.isnan(s("pl")), F.lit(STATUS_SEMI_LATUS))
        .when(F.coalesce(s("mrt") < _lit(1.0), F.lit(True)) | F.isnan(s("mrt")), F.lit(STATUS_DECAYED))
        .otherwise(F.lit(STATUS_OK))
    )
    s.add(status=status)
    ok = s("status") == F.lit(STATUS_OK)
    out = {
        f"{out_prefix}x_km": F.when(ok, s("mrt") * s("ux") * _lit(EARTH_RADIUS_KM)),
        f"{out_prefix}y_km": F.when(ok, s("mrt") * s("uy") * _lit(EARTH_RADIUS_KM)),
        f"{out_prefix}z_km": F.when(ok, s("mrt") * s("uz") * _lit(EARTH_RADIUS_KM)),
        f"{out_prefix}vx_km_s": F.when(ok, (s("mvt") * s("ux") + s("rvdot") * s("vx")) * _lit(VKM_PER_SEC)),
        f"{out_prefix}vy_km_s": F.when(ok, (s("mvt") * s("uy") + s("rvdot") * s("vy")) * _lit(VKM_PER_SEC)),
        f"{out_prefix}vz_km_s": F.when(ok, (s("mvt") * s("uz") + s("rvdot") * s("vz")) * _lit(VKM_PER_SEC)),
        f"{out_prefix}status": s("status").cast("int"),
    }
    return s.df.withColumns(out).drop(*s.names)

"""Near-earth SGP4 on NumPy arrays, run by Spark on Arrow batches.

Same model, constants and status codes as :mod:`.sgp4` (the staged column
version); here one vectorised call handles a whole Arrow batch, which
keeps query planning cheap and the per-row cost to a few array
operations.  Spark still partitions, shuffles and schedules all work; the
function only maps element columns to state columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sgp4 import (
    DEEP_SPACE_PERIOD_MIN, DEG2RAD, EARTH_RADIUS_KM, J2, J3OJ2, J4, KEPLER_ITERATIONS,
    QZMS2T, REV_PER_DAY_TO_RAD_PER_MIN, SS, STATUS_DECAYED, STATUS_DEEP_SPACE,
    STATUS_ECCENTRICITY, STATUS_INVALID, STATUS_MEAN_MOTION, STATUS_OK, STATUS_SEMI_LATUS,
    TWO_PI, VKM_PER_SEC, X2O3, XKE,
)

STATE_TYPE = T.StructType([
    T.StructField("x_km", T.DoubleType()),
    T.StructField("y_km", T.DoubleType()),
    T.StructField("z_km", T.DoubleType()),
    T.StructField("vx_km_s", T.DoubleType()),
    T.StructField("vy_km_s", T.DoubleType()),
    T.StructField("vz_km_s", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
])


def _f(a):
    return np.asarray(a, dtype="float64")


def _nan_or(cond, x):
    return cond | np.isnan(x)


def sgp4_arrays(n_revday, ecco, incl_deg, raan_deg, argp_deg, ma_deg, bstar, tsince, valid):
    """Propagate arrays of element sets by ``tsince`` minutes.

    Returns ``(r, v, status)`` with ``r`` and ``v`` of shape (n, 3) in km
    and km/s (NaN where status is nonzero) and integer statuses.
    """
    with np.errstate(all="ignore"):
        no_kozai = _f(n_revday) * REV_PER_DAY_TO_RAD_PER_MIN
        ecco = _f(ecco)
        inclo = _f(incl_deg) * DEG2RAD
        nodeo = _f(raan_deg) * DEG2RAD
        argpo = _f(argp_deg) * DEG2RAD
        mo = _f(ma_deg) * DEG2RAD
        bstar = _f(bstar)
        t = _f(tsince)
        ok_in = np.asarray(valid, dtype=bool) & ~np.isnan(t)

        # Brouwer mean motion from the Kozai mean motion.
        eccsq = ecco * ecco
        omeosq = 1.0 - eccsq
        rteosq = np.sqrt(omeosq)
        cosio = np.cos(inclo)
        cosio2 = cosio * cosio
        ak = np.power(XKE / no_kozai, X2O3)
        d1 = 0.75 * J2 * (3.0 * cosio2 - 1.0) / (rteosq * omeosq)
        del1 = d1 / (ak * ak)
        adel = ak * (1.0 - del1 * del1 - del1 * (1.0 / 3.0 + 134.0 * del1 * del1 / 81.0))
        del2 = d1 / (adel * adel)
        no_unkozai = no_kozai / (1.0 + del2)
        ao = np.power(XKE / no_unkozai, X2O3)
        sinio = np.sin(inclo)
        po = ao * omeosq
        con42 = 1.0 - 5.0 * cosio2
        con41 = -con42 - cosio2 - cosio2
        posq = po * po
        rp = ao * (1.0 - ecco)
        deep = (TWO_PI / no_unkozai) >= DEEP_SPACE_PERIOD_MIN

        isimp = rp < (220.0 / EARTH_RADIUS_KM + 1.0)
        perige = (rp - 1.0) * EARTH_RADIUS_KM
        sfour_km = np.where(perige < 98.0, 20.0, perige - 78.0)
        low = perige < 156.0
        qz = (120.0 - sfour_km) / EARTH_RADIUS_KM
        qzms24 = np.where(low, qz * qz * qz * qz, QZMS2T)
        sfour = np.where(low, sfour_km / EARTH_RADIUS_KM + 1.0, SS)
        pinvsq = 1.0 / posq
        tsi = 1.0 / (ao - sfour)
        eta = ao * ecco * tsi
        etasq = eta * eta
        eeta = ecco * eta
        psisq = np.abs(1.0 - etasq)
        coef = qzms24 * np.power(tsi, 4.0)
        coef1 = coef / np.power(psisq, 3.5)
        cc2 = coef1 * no_unkozai * (ao * (1.0 + 1.5 * etasq + eeta * (4.0 + etasq))
                                    + 0.375 * J2 * tsi / psisq * con41 * (8.0 + 3.0 * etasq * (8.0 + etasq)))
        cc1 = bstar * cc2
        big_e = ecco > 1.0e-4
        cc3 = np.where(big_e, -2.0 * coef * tsi * J3OJ2 * no_unkozai * sinio / ecco, 0.0)
        x1mth2 = 1.0 - cosio2
        cc4 = 2.0 * no_unkozai * coef1 * ao * omeosq * (
            eta * (2.0 + 0.5 * etasq) + ecco * (0.5 + 2.0 * etasq)
            - J2 * tsi / (ao * psisq) * (
                -3.0 * con41 * (1.0 - 2.0 * eeta + etasq * (1.5 - 0.5 * eeta))
                + 0.75 * x1mth2 * (2.0 * etasq - eeta * (1.0 + etasq)) * np.cos(2.0 * argpo)))
        cc5 = 2.0 * coef1 * ao * omeosq * (1.0 + 2.75 * (etasq + eeta) + eeta * etasq)
        cosio4 = cosio2 * cosio2
        temp1 = 1.5 * J2 * pinvsq * no_unkozai
        temp2 = 0.5 * temp1 * J2 * pinvsq
        temp3 = -0.46875 * J4 * pinvsq * pinvsq * no_unkozai
        mdot = (no_unkozai + 0.5 * temp1 * rteosq * con41
                + 0.0625 * temp2 * rteosq * (13.0 - 78.0 * cosio2 + 137.0 * cosio4))
        argpdot = (-0.5 * temp1 * con42 + 0.0625 * temp2 * (7.0 - 114.0 * cosio2 + 395.0 * cosio4)
                   + temp3 * (3.0 - 36.0 * cosio2 + 49.0 * cosio4))
        xhdot1 = -temp1 * cosio
        nodedot = xhdot1 + (0.5 * temp2 * (4.0 - 19.0 * cosio2) + 2.0 * temp3 * (3.0 - 7.0 * cosio2)) * cosio
        omgcof = bstar * cc3 * np.cos(argpo)
        xmcof = np.where(big_e, -X2O3 * coef * bstar / eeta, 0.0)
        nodecf = 3.5 * omeosq * xhdot1 * cc1
        t2cof = 1.5 * cc1
        xl_div = np.where(np.abs(cosio + 1.0) > 1.5e-12, 1.0 + cosio, 1.5e-12)
        xlcof = -0.25 * J3OJ2 * sinio * (3.0 + 5.0 * cosio) / xl_div
        aycof = -0.5 * J3OJ2 * sinio
        delmotemp = 1.0 + eta * np.cos(mo)
        delmo = delmotemp * delmotemp * delmotemp
        sinmao = np.sin(mo)
        x7thm1 = 7.0 * cosio2 - 1.0
        cc1sq = cc1 * cc1
        d2 = 4.0 * ao * tsi * cc1sq
        tempd = d2 * tsi * cc1 / 3.0
        d3 = (17.0 * ao + sfour) * tempd
        d4 = 0.5 * tempd * ao * tsi * (221.0 * ao + 31.0 * sfour) * cc1
        t3cof = d2 + 2.0 * cc1sq
        t4cof = 0.25 * (3.0 * d3 + cc1 * (12.0 * d2 + 10.0 * cc1sq))
        t5cof = 0.2 * (3.0 * d4 + 12.0 * cc1 * d3 + 6.0 * d2 * d2 + 15.0 * cc1sq * (2.0 * d2 + cc1sq))

        # Secular gravity and atmospheric drag.
        xmdf = mo + mdot * t
        argpdf = argpo + argpdot * t
        nodedf = nodeo + nodedot * t
        t2 = t * t
        nodem = nodedf + nodecf * t2
        tempa = 1.0 - cc1 * t
        tempe = bstar * cc4 * t
        templ = t2cof * t2
        delomg = omgcof * t
        delmtemp = 1.0 + eta * np.cos(xmdf)
        delm = xmcof * (delmtemp * delmtemp * delmtemp - delmo)
        dtemp = delomg + delm
        t3 = t2 * t
        t4 = t3 * t
        mm = np.where(isimp, xmdf, xmdf + dtemp)
        argpm = np.where(isimp, argpdf, argpdf - dtemp)
        tempa = np.where(isimp, tempa, tempa - d2 * t2 - d3 * t3 - d4 * t4)
        tempe = np.where(isimp, tempe, tempe + bstar * cc5 * (np.sin(mm) - sinmao))
        templ = np.where(isimp, templ, templ + t3cof * t3 + t4 * (t4cof + t * t5cof))

        am = np.power(XKE / no_unkozai, X2O3) * tempa * tempa
        nm = XKE / np.power(am, 1.5)
        em0 = ecco - tempe
        em = np.where(em0 < 1.0e-6, 1.0e-6, em0)
        mm = mm + no_unkozai * templ
        xlm = mm + argpm + nodem
        nodep = np.fmod(nodem, TWO_PI)
        argpp = np.fmod(argpm, TWO_PI)
        xlm = np.fmod(xlm, TWO_PI)
        mp = np.fmod(xlm - argpp - nodep, TWO_PI)

        # Long-period periodics.
        axnl = em * np.cos(argpp)
        tmp = 1.0 / (am * (1.0 - em * em))
        aynl = em * np.sin(argpp) + tmp * aycof
        xl = mp + argpp + nodep + tmp * xlcof * axnl

        # Kepler's equation: at most ten Newton steps, each capped at 0.95 rad.
        u = np.fmod(xl - nodep, TWO_PI)
        eo1 = u.copy()
        tem5 = np.full_like(u, 9999.9)
        sineo1 = np.full_like(u, np.nan)
        coseo1 = np.full_like(u, np.nan)
        for _ in range(KEPLER_ITERATIONS):
            active = np.abs(tem5) >= 1.0e-12
            if not active.any():
                break
            sn = np.sin(eo1)
            cs = np.cos(eo1)
            step = (u - aynl * cs + axnl * sn - eo1) / (1.0 - cs * axnl - sn * aynl)
            step = np.clip(step, -0.95, 0.95)
            eo1 = np.where(active, eo1 + step, eo1)
            tem5 = np.where(active, step, tem5)
            sineo1 = np.where(active, sn, sineo1)
            coseo1 = np.where(active, cs, coseo1)

        # Short-period preliminaries and periodics.
        ecose = axnl * coseo1 + aynl * sineo1
        esine = axnl * sineo1 - aynl * coseo1
        el2 = axnl * axnl + aynl * aynl
        pl = am * (1.0 - el2)
        rl = am * (1.0 - ecose)
        rdotl = np.sqrt(am) * esine / rl
        rvdotl = np.sqrt(pl) / rl
        betal = np.sqrt(1.0 - el2)
        tmpb = esine / (1.0 + betal)
        sinu = am / rl * (sineo1 - aynl - axnl * tmpb)
        cosu = am / rl * (coseo1 - axnl + aynl * tmpb)
        su = np.arctan2(sinu, cosu)
        sin2u = (cosu + cosu) * sinu
        cos2u = 1.0 - 2.0 * sinu * sinu
        tmpc = 1.0 / pl
        tp1 = 0.5 * J2 * tmpc
        tp2 = tp1 * tmpc
        mrt = rl * (1.0 - 1.5 * tp2 * betal * con41) + 0.5 * tp1 * x1mth2 * cos2u
        su = su - 0.25 * tp2 * x7thm1 * sin2u
        xnode = nodep + 1.5 * tp2 * cosio * sin2u
        xinc = inclo + 1.5 * tp2 * cosio * sinio * cos2u
        mvt = rdotl - nm * tp1 * x1mth2 * sin2u / XKE
        rvdot = rvdotl + nm * tp1 * (x1mth2 * cos2u + 1.5 * con41) / XKE

        sinsu, cossu = np.sin(su), np.cos(su)
        snod, cnod = np.sin(xnode), np.cos(xnode)
        sini, cosi = np.sin(xinc), np.cos(xinc)
        xmx = -snod * cosi
        xmy = cnod * cosi
        ux = xmx * sinsu + cnod * cossu
        uy = xmy * sinsu + snod * cossu
        uz = sini * sinsu
        vx = xmx * cossu - cnod * sinsu
        vy = xmy * cossu - snod * sinsu
        vz = sini * cossu
        r = np.stack([(mrt * ux) * EARTH_RADIUS_KM, (mrt * uy) * EARTH_RADIUS_KM,
                      (mrt * uz) * EARTH_RADIUS_KM], axis=1)
        v = np.stack([(mvt * ux + rvdot * vx) * VKM_PER_SEC, (mvt * uy + rvdot * vy) * VKM_PER_SEC,
                      (mvt * uz + rvdot * vz) * VKM_PER_SEC], axis=1)

        status = np.select(
            [~ok_in, deep, _nan_or(no_unkozai <= 0.0, no_unkozai),
             _nan_or((em0 >= 1.0) | (em0 < -0.001), em0), _nan_or(pl < 0.0, pl),
             _nan_or(mrt < 1.0, mrt)],
            [STATUS_INVALID, STATUS_DEEP_SPACE, STATUS_MEAN_MOTION, STATUS_ECCENTRICITY,
             STATUS_SEMI_LATUS, STATUS_DECAYED],
            default=STATUS_OK,
        ).astype("int32")
        bad = status != STATUS_OK
        r[bad] = np.nan
        v[bad] = np.nan
    return r, v, status


@F.pandas_udf(STATE_TYPE)
def _propagate_batch(n, e, i, raan, argp, ma, bstar, tsince, valid):
    r, v, status = sgp4_arrays(
        n.to_numpy("float64", na_value=np.nan), e.to_numpy("float64", na_value=np.nan),
        i.to_numpy("float64", na_value=np.nan), raan.to_numpy("float64", na_value=np.nan),
        argp.to_numpy("float64", na_value=np.nan), ma.to_numpy("float64", na_value=np.nan),
        bstar.to_numpy("float64", na_value=np.nan), tsince.to_numpy("float64", na_value=np.nan),
        valid.fillna(False).to_numpy(bool),
    )
    out = pd.DataFrame({
        "x_km": r[:, 0], "y_km": r[:, 1], "z_km": r[:, 2],
        "vx_km_s": v[:, 0], "vy_km_s": v[:, 1], "vz_km_s": v[:, 2],
        "status": status,
    })
    # NaN marks a failed prediction; Arrow turns None into SQL null.
    return out.astype({c: "object" for c in out.columns[:6]}).where(out.notna(), None)


def state_struct(n: Column, e: Column, i: Column, raan: Column, argp: Column, ma: Column,
                 bstar: Column, tsince: Column, valid: Column) -> Column:
    """Struct column of the TEME state at ``tsince`` minutes and its status."""
    return _propagate_batch(n, e, i, raan, argp, ma, bstar, tsince.cast("double"),
                            F.coalesce(valid, F.lit(False)))

"""Column groups of the EMIR trade table, one function per group.

Every group takes the typed ``Stat`` struct (NULL for a row that did not
parse) and returns aliased column expressions; the trade table is the
concatenation of all groups in order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.columns import (
    amount_parts,
    array_reshape,
    at,
    choice_label,
    choice_value,
    flatten_block,
    flatten_paths,
    non_empty,
    presence_flag,
    present_values,
)
from ..layouts.emir import commodity_leaves

TX = "CmonTradData.TxData"
CONTRACT = "CmonTradData.CtrctData"
PARTIES = "CtrPtySpcfcData.CtrPty"

# Organisation block: LEI, or another id with scheme, issuer, name and domicile.
ORG_BLOCK = {
    "lei": "LEI",
    "other_id": "Othr.Id.Id",
    "other_id_scheme": "Othr.Id.SchmeNm",
    "other_id_issuer": "Othr.Id.Issr",
    "name": "Othr.Nm",
    "domicile": "Othr.Dmcl",
}

NATURE_BRANCHES = [("FI", "FI"), ("NFI", "NFI"), ("CntrlCntrPty", "CCP"), ("Othr", "OTHR")]


def nature(r: Column, path: str) -> Column:
    """FI, NFI, CCP or OTHR: the first present branch of a counterparty nature."""
    return choice_label(at(r, path), NATURE_BRANCHES)


def sectors(r: Column, path: str) -> Column:
    """Every FI sector code, if any, else every NFI sector id, in order, else NULL."""
    return choice_value(present_values(at(r, f"{path}.FI.Sctr.Cd")), present_values(at(r, f"{path}.NFI.Sctr.Id")))


def identifiers(r: Column) -> list[Column]:
    return flatten_paths(
        r,
        {
            "trade_id": f"{TX}.TxId.UnqTxIdr",
            "trade_id_proprietary": f"{TX}.TxId.Prtry.Id",
            "prior_trade_id": f"{TX}.PrrTxId.UnqTxIdr",
            "prior_trade_id_proprietary": f"{TX}.PrrTxId.Prtry.Id",
            "prior_trade_id_not_available": f"{TX}.PrrTxId.NotAvlbl",
            "subsequent_trade_id": f"{TX}.SbsqntTxId.UnqTxIdr",
            "subsequent_trade_id_proprietary": f"{TX}.SbsqntTxId.Prtry.Id",
            "subsequent_trade_id_not_available": f"{TX}.SbsqntTxId.NotAvlbl",
            "report_tracking_number": f"{TX}.RptTrckgNb",
            "platform_id": f"{TX}.PltfmIdr",
        },
    )


def counterparties(r: Column) -> list[Column]:
    rp, op = f"{PARTIES}.RptgCtrPty", f"{PARTIES}.OthrCtrPty"
    return [
        at(r, f"{rp}.Id.Lgl.Id.LEI").alias("reporter_lei"),
        at(r, f"{rp}.Id.Lgl.Id.Othr.Id.Id").alias("reporter_other_id"),
        nature(r, f"{rp}.Ntr").alias("reporter_nature"),
        sectors(r, f"{rp}.Ntr").alias("reporter_sectors"),
        F.coalesce(at(r, f"{rp}.Ntr.FI.ClrThrshld"), at(r, f"{rp}.Ntr.NFI.ClrThrshld")).alias("reporter_clr_threshold"),
        at(r, f"{rp}.Ntr.NFI.DrctlyLkdActvty").alias("reporter_nfi_directly_linked_activity"),
        presence_flag(r, at(r, f"{rp}.Ntr.CntrlCntrPty")).alias("reporter_is_central_counterparty"),
        at(r, f"{rp}.TradgCpcty").alias("reporter_trading_capacity"),
        at(r, f"{rp}.DrctnOrSd.Drctn.DrctnOfTheFrstLeg").alias("reporter_direction_first_leg"),
        at(r, f"{rp}.DrctnOrSd.Drctn.DrctnOfTheScndLeg").alias("reporter_direction_second_leg"),
        at(r, f"{rp}.DrctnOrSd.CtrPtySd").alias("reporter_side"),
        at(r, f"{op}.IdTp.Lgl.Id.LEI").alias("other_cp_lei"),
        F.coalesce(at(r, f"{op}.IdTp.Lgl.Ctry"), at(r, f"{op}.IdTp.Ntrl.Ctry")).alias("other_cp_country"),
        at(r, f"{op}.IdTp.Ntrl.Id.Id.Id").alias("other_cp_natural_person_id"),
        nature(r, f"{op}.Ntr").alias("other_cp_nature"),
        sectors(r, f"{op}.Ntr").alias("other_cp_sectors"),
        F.coalesce(at(r, f"{op}.Ntr.FI.ClrThrshld"), at(r, f"{op}.Ntr.NFI.ClrThrshld")).alias("other_cp_clr_threshold"),
        presence_flag(r, at(r, f"{op}.Ntr.CntrlCntrPty")).alias("other_cp_is_central_counterparty"),
        at(r, f"{op}.RptgOblgtn").alias("other_cp_has_reporting_obligation"),
    ]


ROLE_ROOTS = {
    "broker": "Brkr",
    "submitting_agent": "SubmitgAgt",
    "clearing_member": "ClrMmb.Lgl.Id",
    "entity_responsible_for_report": "NttyRspnsblForRpt",
}


def roles(r: Column, which: tuple[str, ...] = tuple(ROLE_ROOTS)) -> list[Column]:
    cols: list[Column] = []
    for prefix in which:
        cols += flatten_block(at(r, f"{PARTIES}.{ROLE_ROOTS[prefix]}"), prefix, ORG_BLOCK)
    return cols


def basket_constituents(r: Column) -> Column:
    return array_reshape(
        at(r, f"{CONTRACT}.UndrlygInstrm.Bskt.Cnsttnts"),
        {"isin": "InstrmId.ISIN", "alternative_id": "InstrmId.AltrntvInstrmId"},
    )


def contract(r: Column) -> list[Column]:
    k, u = CONTRACT, f"{CONTRACT}.UndrlygInstrm"
    head = flatten_paths(
        r,
        {
            "contract_type": f"{k}.CtrctTp",
            "asset_class": f"{k}.AsstClss",
            "product_classification": f"{k}.PdctClssfctn",
            "product_isin": f"{k}.PdctId.ISIN",
            "product_unq_pdct_idr": f"{k}.PdctId.UnqPdctIdr.Id",
            "product_alternative_id": f"{k}.PdctId.AltrntvInstrmId",
            "underlying_isin": f"{u}.ISIN",
            "underlying_alternative_id": f"{u}.AltrntvInstrmId",
            "underlying_unq_pdct_idr": f"{u}.UnqPdctIdr.Id",
            "underlying_index_isin": f"{u}.Indx.ISIN",
            "underlying_index_name": f"{u}.Indx.Nm",
            "underlying_index_value": f"{u}.Indx.Indx",
            "underlying_basket_structure": f"{u}.Bskt.Strr",
            "underlying_basket_id": f"{u}.Bskt.Id",
        },
    )
    tail = flatten_paths(
        r,
        {
            "underlying_id_not_available": f"{u}.IdNotAvlbl",
            "settlement_ccy": f"{k}.SttlmCcy.Ccy",
            "settlement_ccy_second_leg": f"{k}.SttlmCcyScndLeg.Ccy",
            "deriv_based_on_crypto": f"{k}.DerivBasedOnCrptAsst",
        },
    )
    return head + [basket_constituents(r).alias("basket_constituents")] + tail


def settlement_dates(r: Column) -> Column:
    return present_values(at(r, f"{TX}.SttlmDt"))


def terms(r: Column) -> list[Column]:
    t = TX
    return [
        at(r, f"{t}.ExctnTmStmp").alias("execution_ts"),
        at(r, f"{t}.FctvDt").alias("effective_dt"),
        at(r, f"{t}.XprtnDt").alias("expiration_dt"),
        at(r, f"{t}.EarlyTermntnDt").alias("early_termination_dt"),
        settlement_dates(r).alias("settlement_dates"),
        at(r, f"{t}.DlvryTp").alias("delivery_type"),
        at(r, f"{t}.CollPrtflCd.Prtfl.Cd").alias("collateral_portfolio_cd"),
        presence_flag(r, at(r, f"{t}.CollPrtflCd.Prtfl.NoPrtfl")).alias("has_no_collateral_portfolio"),
        at(r, f"{t}.MstrAgrmt.Tp.Tp").alias("master_agreement_type"),
        at(r, f"{t}.MstrAgrmt.Tp.Prtry").alias("master_agreement_type_proprietary"),
        at(r, f"{t}.MstrAgrmt.Vrsn").alias("master_agreement_version"),
        at(r, f"{t}.MstrAgrmt.OthrMstrAgrmtDtls").alias("master_agreement_other_details"),
    ]


def price(r: Column) -> list[Column]:
    p = f"{TX}.TxPric"
    return [
        at(r, f"{p}.Pric.MntryVal.Amt._VALUE").alias("price_monetary_value"),
        at(r, f"{p}.Pric.MntryVal.Amt._Ccy").alias("price_monetary_ccy"),
        at(r, f"{p}.Pric.MntryVal.Sgn").alias("price_monetary_sign"),
        at(r, f"{p}.Pric.Unit").alias("price_unit"),
        at(r, f"{p}.Pric.Pctg").alias("price_percentage"),
        at(r, f"{p}.Pric.Yld").alias("price_yield"),
        at(r, f"{p}.Pric.PdgPric").alias("price_pending"),
        at(r, f"{p}.Pric.Othr.Val").alias("price_other_value"),
        at(r, f"{p}.Pric.Othr.Tp").alias("price_other_type"),
        at(r, f"{p}.PricMltplr").alias("price_multiplier"),
    ]


def notional(r: Column) -> list[Column]:
    n, q = f"{TX}.NtnlAmt", f"{TX}.NtnlQty"
    return (
        [
            at(r, f"{n}.FrstLeg.Amt.Amt._VALUE").alias("notional_first_leg_amount"),
            at(r, f"{n}.FrstLeg.Amt.Amt._Ccy").alias("notional_first_leg_ccy"),
            at(r, f"{n}.FrstLeg.Amt.Sgn").alias("notional_first_leg_sign"),
            at(r, f"{n}.ScndLeg.Amt.Amt._VALUE").alias("notional_second_leg_amount"),
            at(r, f"{n}.ScndLeg.Amt.Amt._Ccy").alias("notional_second_leg_ccy"),
            at(r, f"{n}.ScndLeg.Amt.Sgn").alias("notional_second_leg_sign"),
            at(r, f"{n}.ScndLeg.Ccy").alias("notional_second_leg_currency"),
            at(r, f"{q}.FrstLeg.TtlQty").alias("notional_first_leg_total_qty"),
            at(r, f"{q}.ScndLeg.TtlQty").alias("notional_second_leg_total_qty"),
            at(r, f"{TX}.Qty.Unit").alias("qty_unit"),
        ]
        + amount_parts(at(r, f"{TX}.Qty.NmnlVal"), "qty_nominal_value", "qty_nominal_ccy")
        + amount_parts(at(r, f"{TX}.Qty.MntryVal"), "qty_monetary_value", "qty_monetary_ccy")
    )


def clearing(r: Column) -> list[Column]:
    c = f"{TX}.TradClr"
    return (
        [
            at(r, f"{c}.ClrOblgtn").alias("clearing_obligation"),
            presence_flag(r, at(r, f"{c}.ClrSts.Clrd")).alias("is_cleared"),
        ]
        + flatten_block(at(r, f"{c}.ClrSts.Clrd.Dtls.CCP"), "ccp", ORG_BLOCK)
        + [
            at(r, f"{c}.ClrSts.Clrd.Dtls.ClrDtTm").alias("cleared_ts"),
            at(r, f"{c}.ClrSts.NonClrd.Rsn").alias("clearing_non_cleared_reason"),
            at(r, f"{c}.IntraGrp").alias("is_intragroup"),
        ]
    )


# Fixed and floating terms of one interest-rate leg.
RATE_LEG_BLOCK = {
    "fixed_rate": "Fxd.Rate.Rate",
    "fixed_day_count": "Fxd.DayCnt.Cd",
    "fixed_day_count_narr": "Fxd.DayCnt.Nrrtv",
    "fixed_pmt_freq_unit": "Fxd.PmtFrqcy.Term.Unit",
    "fixed_pmt_freq_val": "Fxd.PmtFrqcy.Term.Val",
    "fixed_pmt_freq_prop": "Fxd.PmtFrqcy.Prtry",
    "floating_index_id": "Fltg.Id",
    "floating_index_name": "Fltg.Nm",
    "floating_rate_cd": "Fltg.Rate.Cd",
    "floating_rate_prop": "Fltg.Rate.Prtry",
    "floating_ref_period_unit": "Fltg.RefPrd.Unit",
    "floating_ref_period_val": "Fltg.RefPrd.Val",
    "floating_spread_value": "Fltg.Sprd.MntryVal.Amt._VALUE",
    "floating_spread_ccy": "Fltg.Sprd.MntryVal.Amt._Ccy",
    "floating_spread_sign": "Fltg.Sprd.MntryVal.Sgn",
    "floating_spread_pct": "Fltg.Sprd.Pctg",
    "floating_spread_bps": "Fltg.Sprd.BsisPtSprd",
    "floating_day_count": "Fltg.DayCnt.Cd",
    "floating_pmt_freq_unit": "Fltg.PmtFrqcy.Term.Unit",
    "floating_pmt_freq_val": "Fltg.PmtFrqcy.Term.Val",
    "floating_pmt_freq_prop": "Fltg.PmtFrqcy.Prtry",
    "floating_rst_freq_unit": "Fltg.RstFrqcy.Term.Unit",
    "floating_rst_freq_val": "Fltg.RstFrqcy.Term.Val",
}


def rate_legs(r: Column) -> list[Column]:
    return flatten_block(at(r, f"{TX}.IntrstRate.FrstLeg"), "ir_first_leg", RATE_LEG_BLOCK) + flatten_block(
        at(r, f"{TX}.IntrstRate.ScndLeg"), "ir_second_leg", RATE_LEG_BLOCK
    )


def fx(r: Column) -> list[Column]:
    x = f"{TX}.Ccy"
    return flatten_paths(
        r,
        {
            "delivery_ccy_cross": f"{x}.DlvrblCrossCcy",
            "xchg_rate": f"{x}.XchgRate",
            "forward_xchg_rate": f"{x}.FwdXchgRate",
            "xchg_base_ccy": f"{x}.XchgRateBsis.CcyPair.BaseCcy",
            "xchg_quoted_ccy": f"{x}.XchgRateBsis.CcyPair.QtdCcy",
            "xchg_rate_basis_proprietary": f"{x}.XchgRateBsis.Prtry",
        },
    )


def lifecycle(r: Column) -> list[Column]:
    t = TX
    return flatten_paths(
        r,
        {
            "contract_modification_action_type": "CmonTradData.CtrctMod.ActnTp",
            "contract_modification_level": "CmonTradData.CtrctMod.Lvl",
            "is_compression": f"{t}.Cmprssn",
            "is_post_trade_risk_reduction": f"{t}.PstTradRskRdctnFlg",
            "ptrr_technique": f"{t}.PstTradRskRdctnEvt.Tchnq",
            "ptrr_service_provider_lei": f"{t}.PstTradRskRdctnEvt.SvcPrvdr.LEI",
            "deriv_event_type": f"{t}.DerivEvt.Tp",
            "deriv_event_ptrr_strr": f"{t}.DerivEvt.Id.PstTradRskRdctnIdr.Strr",
            "deriv_event_ptrr_id": f"{t}.DerivEvt.Id.PstTradRskRdctnIdr.Id",
            "deriv_event_dt": f"{t}.DerivEvt.TmStmp.Dt",
        },
    ) + [
        choice_value(at(r, f"{t}.TradConf.Confd.Tp"), at(r, f"{t}.TradConf.NonConfd.Tp")).alias("trade_confirmation_type"),
        at(r, f"{t}.TradConf.Confd.TmStmp").alias("trade_confirmation_ts"),
    ]


def valuation(r: Column) -> list[Column]:
    v = "CtrPtySpcfcData.Valtn"
    return [
        at(r, f"{v}.CtrctVal.Amt._VALUE").alias("contract_value"),
        at(r, f"{v}.CtrctVal.Amt._Ccy").alias("contract_value_ccy"),
        at(r, f"{v}.CtrctVal.Sgn").alias("contract_value_sign"),
        at(r, f"{v}.Dlta").alias("delta"),
        at(r, f"{v}.TmStmp").alias("valuation_ts"),
        at(r, f"{v}.Tp").alias("valuation_type"),
    ]


def option(r: Column) -> list[Column]:
    o = f"{TX}.Optn"
    return [
        at(r, f"{o}.Tp").alias("option_type"),
        at(r, f"{o}.ExrcStyle").alias("option_exercise_style"),
        at(r, f"{o}.StrkPric.MntryVal.Amt._VALUE").alias("option_strike_price"),
        at(r, f"{o}.StrkPric.MntryVal.Amt._Ccy").alias("option_strike_price_ccy"),
        at(r, f"{o}.StrkPric.MntryVal.Sgn").alias("option_strike_price_sign"),
        at(r, f"{o}.StrkPric.Unit").alias("option_strike_price_unit"),
        at(r, f"{o}.StrkPric.Pctg").alias("option_strike_price_pct"),
        at(r, f"{o}.StrkPric.Yld").alias("option_strike_price_yield"),
        at(r, f"{o}.PrmAmt._VALUE").alias("option_premium_amount"),
        at(r, f"{o}.PrmAmt._Ccy").alias("option_premium_ccy"),
        at(r, f"{o}.PrmPmtDt").alias("option_premium_payment_dt"),
        at(r, f"{o}.MtrtyDtOfUndrlyg").alias("option_underlying_maturity_dt"),
    ]


def credit(r: Column) -> list[Column]:
    k = f"{TX}.Cdt"
    return flatten_paths(
        r,
        {
            "credit_seniority": f"{k}.Snrty",
            "credit_reference_party_lei": f"{k}.RefPty.LEI",
            "credit_reference_party_country": f"{k}.RefPty.Ctry",
            "credit_reference_party_country_subdivision": f"{k}.RefPty.CtrySubDvsn",
            "credit_payment_freq": f"{k}.PmtFrqcy",
            "credit_calculation_basis": f"{k}.ClctnBsis",
            "credit_series": f"{k}.Srs",
            "credit_version": f"{k}.Vrsn",
            "credit_index_factor": f"{k}.IndxFctr",
            "credit_tranche_attachment": f"{k}.Trch.Trnchd.AttchmntPt",
            "credit_tranche_detachment": f"{k}.Trch.Trnchd.DtchmntPt",
            "credit_tranche_untranched": f"{k}.Trch.Utrnchd",
        },
    )


OTHER_PAYMENT_FIELDS = {
    "payment_type": "PmtTp.Tp",
    "amount": "PmtAmt.Amt._VALUE",
    "currency": "PmtAmt.Amt._Ccy",
    "sign": "PmtAmt.Sgn",
    "payment_dt": "PmtDt",
    "payer_lei": "PmtPyer.Lgl.LEI",
    "payer_natural_id": "PmtPyer.Ntrl.Id.Id",
    "receiver_lei": "PmtRcvr.Lgl.LEI",
    "receiver_natural_id": "PmtRcvr.Ntrl.Id.Id",
}


def package_payments(r: Column) -> list[Column]:
    return [
        at(r, f"{TX}.Packg.CmplxTradId").alias("package_complex_trade_id"),
        at(r, f"{TX}.Packg.Pric").alias("package_price"),
        at(r, f"{TX}.Packg.Sprd").alias("package_spread"),
        array_reshape(at(r, f"{TX}.OthrPmt"), OTHER_PAYMENT_FIELDS).alias("other_payments"),
    ]


def commodity(r: Column) -> list[Column]:
    leaves = commodity_leaves()
    base = [at(r, f"{TX}.Cmmdty.{'.'.join(p)}.BasePdct") for p, _ in leaves]
    sub = [at(r, f"{TX}.Cmmdty.{'.'.join(p)}.SubPdct") for p, _ in leaves if len(p) == 2]
    extra = [at(r, f"{TX}.Cmmdty.{'.'.join(p)}.AddtlSubPdct") for p, has in leaves if has]
    return [
        choice_value(*base).alias("commodity_base_product"),
        choice_value(*sub).alias("commodity_sub_product"),
        choice_value(*extra).alias("commodity_additional_sub_product"),
    ]


def energy(r: Column) -> list[Column]:
    n = f"{TX}.NrgySpcfcAttrbts"
    return [
        at(r, f"{n}.IntrCnnctnPt").alias("energy_interconnection_point"),
        at(r, f"{n}.LdTp").alias("energy_load_type"),
        non_empty(at(r, f"{n}.DlvryPtOrZone")).alias("energy_delivery_zones"),
        non_empty(at(r, f"{n}.DlvryAttr")).alias("energy_delivery_attributes"),
    ]


def audit(r: Column, file_path: Column, file_name: Column, modified_at: Column, ingested_at: Column) -> list[Column]:
    from ..functions.filenames import emir_row_reporting_date

    return [
        at(r, "TechAttrbts.RcncltnFlg").alias("reconciliation_flag"),
        at(r, "CtrPtySpcfcData.RptgTmStmp").alias("reporting_ts"),
        emir_row_reporting_date(modified_at).alias("reporting_date"),
        file_path.alias("file_path"),
        file_name.alias("file_name"),
        ingested_at.alias("ingested_at"),
        F.current_timestamp().alias("silver_processed_at"),
    ]


# The elements that a group reads, where these are a small part of a row; other groups read the whole row.
ELEMENTS = {
    "emir_trade_identifiers": [f"{TX}.{e}" for e in ("TxId", "PrrTxId", "SbsqntTxId", "RptTrckgNb", "PltfmIdr")],
    "emir_trade_price": [f"{TX}.TxPric"],
    "emir_trade_valuation": ["CtrPtySpcfcData.Valtn"],
    "emir_trade_audit": ["TechAttrbts.RcncltnFlg", "CtrPtySpcfcData.RptgTmStmp"],
}

# Groups in table order; ``audit`` closes the table.
GROUPS = {
    "emir_trade_identifiers": identifiers,
    "emir_trade_counterparties": counterparties,
    "emir_trade_roles": roles,
    "emir_trade_contract": contract,
    "emir_trade_terms": terms,
    "emir_trade_price": price,
    "emir_trade_notional": notional,
    "emir_trade_clearing": clearing,
    "emir_trade_rate_legs": rate_legs,
    "emir_trade_fx": fx,
    "emir_trade_lifecycle": lifecycle,
    "emir_trade_valuation": valuation,
    "emir_trade_option": option,
    "emir_trade_credit": credit,
    "emir_trade_package_payments": package_payments,
    "emir_trade_commodity": commodity,
    "emir_trade_energy": energy,
}

"""Column groups of the MiFIR transaction and submission-file tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.columns import (
    array_pluck,
    at,
    choice_label,
    choice_value,
    element_count,
    first_element,
    flatten_block,
    non_empty,
    typed_null_columns,
)
from ..functions.filenames import utc_timestamp


def action_type(r: Column) -> Column:
    """NEW, CXL or UNKNOWN (also for a row that did not parse)."""
    return F.coalesce(choice_label(r, [("New", "NEW"), ("Cxl", "CXL")]), F.lit("UNKNOWN"))


def transaction_id(r: Column) -> Column:
    return choice_value(at(r, "New.TxId"), at(r, "Cxl.TxId"))


def identity(r: Column) -> list[Column]:
    return [
        transaction_id(r).alias("transaction_id"),
        action_type(r).alias("action_type"),
        choice_value(at(r, "New.ExctgPty"), at(r, "Cxl.ExctgPty")).alias("executing_party_lei"),
        choice_value(at(r, "New.SubmitgPty"), at(r, "Cxl.SubmitgPty")).alias("submitting_party_lei"),
        at(r, "New.InvstmtPtyInd").alias("investment_party_indicator"),
    ]


def _side(r: Column, path: str, prefix: str) -> list[Column]:
    owner = first_element(at(r, f"{path}.AcctOwnr"))
    return (
        [at(owner, "Id.LEI").alias(f"{prefix}_lei")]
        + typed_null_columns(
            {
                f"{prefix}_other_id": "string",
                f"{prefix}_other_id_scheme": "string",
                f"{prefix}_other_id_scheme_proprietary": "string",
            }
        )
        + [
            at(owner, "Id.MIC").alias(f"{prefix}_mic"),
            at(owner, "Id.Intl").alias(f"{prefix}_intl_person_id"),
            at(owner, "CtryOfBrnch").alias(f"{prefix}_country_of_branch"),
            element_count(at(r, f"{path}.AcctOwnr")).alias(f"{prefix}_account_owner_count"),
            element_count(at(r, f"{path}.DcsnMakr")).alias(f"{prefix}_decision_maker_count"),
        ]
    )


def buyer_seller(r: Column) -> list[Column]:
    return (
        _side(r, "New.Buyr", "buyer")
        + _side(r, "New.Sellr", "seller")
        + [
            at(r, "New.OrdrTrnsmssn.TrnsmssnInd").alias("order_transmission_indicator"),
            at(r, "New.OrdrTrnsmssn.TrnsmttgBuyr").alias("order_transmitting_buyer_lei"),
            at(r, "New.OrdrTrnsmssn.TrnsmttgSellr").alias("order_transmitting_seller_lei"),
        ]
    )


def trade_details(r: Column) -> list[Column]:
    t = "New.Tx"
    p = f"{t}.Pric.Pric"
    return [
        at(r, f"{t}.TradDt").alias("trade_dt"),
        at(r, f"{t}.TradgCpcty").alias("trading_capacity"),
        at(r, f"{t}.Qty.Unit").alias("quantity_unit"),
        at(r, f"{t}.Qty.NmnlVal._VALUE").alias("quantity_nominal_value"),
        at(r, f"{t}.Qty.NmnlVal._Ccy").alias("quantity_nominal_currency"),
        at(r, f"{t}.Qty.MntryVal._VALUE").alias("quantity_monetary_value"),
        at(r, f"{t}.Qty.MntryVal._Ccy").alias("quantity_monetary_currency"),
        at(r, f"{t}.DerivNtnlChng").alias("derivative_notional_change"),
        at(r, f"{p}.MntryVal.Amt._VALUE").alias("price_amount"),
        at(r, f"{p}.MntryVal.Amt._Ccy").alias("price_currency"),
        at(r, f"{p}.MntryVal.Sgn").alias("price_sign"),
        at(r, f"{p}.Pctg").alias("price_percentage"),
        at(r, f"{p}.Yld").alias("price_yield"),
        at(r, f"{p}.BsisPts").alias("price_basis_points"),
        at(r, f"{t}.Pric.NoPric.Pdg").alias("price_pending_reason"),
        at(r, f"{t}.Pric.NoPric.Ccy").alias("price_pending_currency"),
        at(r, f"{t}.UpFrntPmt.Amt._VALUE").alias("up_front_payment_amount"),
        at(r, f"{t}.UpFrntPmt.Amt._Ccy").alias("up_front_payment_currency"),
        at(r, f"{t}.UpFrntPmt.Sgn").alias("up_front_payment_sign"),
        at(r, f"{t}.NetAmt").alias("net_amount"),
        at(r, f"{t}.TradVn").alias("trade_venue_mic"),
        at(r, f"{t}.CtryOfBrnch").alias("trade_country_of_branch"),
        at(r, f"{t}.TradPlcMtchgId").alias("trade_place_matching_id"),
        at(r, f"{t}.CmplxTradCmpntId").alias("complex_trade_component_id"),
    ]


def underlying_type(r: Column) -> Column:
    return choice_label(at(r, "New.FinInstrm.Othr.DerivInstrmAttrbts.UndrlygInstrm"), [("Swp", "SWAP"), ("Othr", "OTHER")])


def instrument(r: Column) -> list[Column]:
    f = "New.FinInstrm"
    g = f"{f}.Othr.FinInstrmGnlAttrbts"
    a = f"{f}.Othr.DerivInstrmAttrbts"
    return [
        choice_value(at(r, f"{f}.Id"), at(r, f"{g}.Id")).alias("instrument_isin"),
        at(r, f"{g}.FullNm").alias("instrument_full_name"),
        at(r, f"{g}.ClssfctnTp").alias("instrument_classification"),
        at(r, f"{g}.NtnlCcy").alias("instrument_notional_currency"),
        F.lit(None).cast("boolean").alias("instrument_commodity_derivative"),
        at(r, f"{a}.AsstClssSpcfcAttrbts.Intrst.OthrNtnlCcy").alias("interest_other_notional_currency"),
        at(r, f"{a}.AsstClssSpcfcAttrbts.FX.OthrNtnlCcy").alias("fx_other_notional_currency"),
        at(r, f"{a}.PricMltplr").alias("instrument_price_multiplier"),
        at(r, f"{a}.DlvryTp").alias("instrument_delivery_type"),
        F.lit(None).cast("date").alias("instrument_maturity_dt"),
        at(r, f"{a}.XpryDt").alias("instrument_expiry_dt"),
        at(r, f"{a}.StrkPric.Pric.MntryVal.Amt._VALUE").alias("instrument_strike_price"),
        at(r, f"{a}.StrkPric.Pric.MntryVal.Amt._Ccy").alias("instrument_strike_price_ccy"),
        at(r, f"{a}.StrkPric.Pric.Pctg").alias("instrument_strike_price_percent"),
        at(r, f"{a}.StrkPric.Pric.Yld").alias("instrument_strike_price_yield"),
        at(r, f"{a}.OptnTp").alias("instrument_option_type"),
        at(r, f"{a}.OptnExrcStyle").alias("instrument_option_exercise_style"),
        underlying_type(r).alias("underlying_type"),
    ]


# One underlying instrument or index, and a basket of them (aligned arrays).
SINGLE_BLOCK = {
    "isin": "ISIN",
    "index_isin": "Indx.ISIN",
    "index_ref_rate_code": "Indx.Nm.RefRate.Indx",
    "index_ref_rate_name": "Indx.Nm.RefRate.Nm",
    "index_term_unit": "Indx.Nm.Term.Unit",
    "index_term_value": "Indx.Nm.Term.Val",
}
BASKET_INDEX_BLOCK = {
    "index_isins": "ISIN",
    "index_ref_rate_codes": "Nm.RefRate.Indx",
    "index_ref_rate_names": "Nm.RefRate.Nm",
    "index_term_units": "Nm.Term.Unit",
    "index_term_values": "Nm.Term.Val",
}


def underlying(r: Column) -> list[Column]:
    u = "New.FinInstrm.Othr.DerivInstrmAttrbts.UndrlygInstrm"
    cols: list[Column] = []
    for prefix, path in (("swap_in", "Swp.SwpIn"), ("swap_out", "Swp.SwpOut"), ("other", "Othr")):
        root = at(r, f"{u}.{path}")
        cols += flatten_block(at(root, "Sngl"), f"underlying_{prefix}_single", SINGLE_BLOCK)
        cols.append(non_empty(at(root, "Bskt.ISIN")).alias(f"underlying_{prefix}_basket_isins"))
        indices = at(root, "Bskt.Indx")
        for name, p in BASKET_INDEX_BLOCK.items():
            cols.append(non_empty(array_pluck(indices, p)).alias(f"underlying_{prefix}_basket_{name}"))
    return cols


def _actor(r: Column, path: str, prefix: str) -> list[Column]:
    root = at(r, path)
    return typed_null_columns(
        {f"{prefix}_lei": "string", f"{prefix}_first_name": "string", f"{prefix}_last_name": "string", f"{prefix}_birth_dt": "date"}
    ) + [
        at(root, "CtryOfBrnch").alias(f"{prefix}_country"),
        at(root, "Othr.Id").alias(f"{prefix}_other_id"),
        at(root, "Othr.SchmeNm.Cd").alias(f"{prefix}_other_scheme"),
        at(root, "Othr.SchmeNm.Prtry").alias(f"{prefix}_other_scheme_proprietary"),
    ]


def persons(r: Column) -> list[Column]:
    return (
        _actor(r, "New.InvstmtDcsnPrsn.Prsn", "investment_decision_person")
        + [at(r, "New.InvstmtDcsnPrsn.Algo").alias("investment_decision_algo_id")]
        + _actor(r, "New.ExctgPrsn.Prsn", "executing_person")
        + [
            at(r, "New.ExctgPrsn.Clnt").alias("executing_person_client_indicator"),
            at(r, "New.ExctgPrsn.Algo").alias("executing_algo_id"),
        ]
    )


def indicators(r: Column) -> list[Column]:
    a = "New.AddtlAttrbts"
    return [
        at(r, f"{a}.ShrtSellgInd").alias("short_selling_indicator"),
        non_empty(at(r, f"{a}.WvrInd")).alias("waiver_indicators"),
        non_empty(at(r, f"{a}.OTCPstTradInd")).alias("otc_post_trade_indicators"),
        F.lit(None).cast("string").alias("commodity_derivative_indicator"),
        at(r, f"{a}.RskRdcgTx").alias("risk_reducing_transaction"),
        at(r, f"{a}.SctiesFincgTxInd").alias("securities_financing_tx_indicator"),
    ]


TRANSACTION_GROUPS = {
    "mifir_txn_identity": identity,
    "mifir_txn_buyer_seller": buyer_seller,
    "mifir_txn_trade_details": trade_details,
    "mifir_txn_instrument": instrument,
    "mifir_txn_underlying": underlying,
    "mifir_txn_persons": persons,
    "mifir_txn_indicators": indicators,
}


# ---- envelope -------------------------------------------------------------

ADDRESS_BLOCK = {
    "address_type": "AdrTp",
    "department": "Dept",
    "sub_department": "SubDept",
    "street_name": "StrtNm",
    "building_number": "BldgNb",
    "post_code": "PstCd",
    "town_name": "TwnNm",
    "country_sub_division": "CtrySubDvsn",
    "country": "Ctry",
    "address_lines": "AdrLine",
}
OTHER_ID_ARRAYS = {"ids": "Id", "scheme_codes": "SchmeNm.Cd", "scheme_proprietaries": "SchmeNm.Prtry", "issuers": "Issr"}


def _other_arrays(values: Column, prefix: str) -> list[Column]:
    return [non_empty(array_pluck(values, p)).alias(f"{prefix}_{n}") for n, p in OTHER_ID_ARRAYS.items()]


def organisation(party: Column, prefix: str) -> list[Column]:
    """Organisation-id block of a header party: 32 columns."""
    o = at(party, "OrgId")
    birth = at(o, "Id.PrvtId.DtAndPlcOfBirth")
    contact = at(o, "CtctDtls")
    return (
        [at(o, "Id.OrgId.AnyBIC").alias(f"{prefix}_bic"), at(o, "Nm").alias(f"{prefix}_org_name")]
        + [at(o, f"PstlAdr.{p}").alias(f"{prefix}_org_{n}") for n, p in ADDRESS_BLOCK.items()]
        + _other_arrays(at(o, "Id.OrgId.Othr"), f"{prefix}_org_other")
        + [
            F.try_to_date(F.trim(at(birth, "BirthDt"))).alias(f"{prefix}_person_birth_dt"),
            at(birth, "PrvcOfBirth").alias(f"{prefix}_person_province_of_birth"),
            at(birth, "CityOfBirth").alias(f"{prefix}_person_city_of_birth"),
            at(birth, "CtryOfBirth").alias(f"{prefix}_person_country_of_birth"),
        ]
        + _other_arrays(at(o, "Id.PrvtId.Othr"), f"{prefix}_person_other")
        + [
            at(o, "CtryOfRes").alias(f"{prefix}_country_of_residence"),
            at(contact, "NmPrfx").alias(f"{prefix}_contact_name_prefix"),
            at(contact, "Nm").alias(f"{prefix}_contact_name"),
            at(contact, "PhneNb").alias(f"{prefix}_contact_phone"),
            at(contact, "MobNb").alias(f"{prefix}_contact_mobile"),
            at(contact, "FaxNb").alias(f"{prefix}_contact_fax"),
            at(contact, "EmailAdr").alias(f"{prefix}_contact_email"),
            at(contact, "Othr").alias(f"{prefix}_contact_other"),
        ]
    )


def institution(party: Column, prefix: str) -> list[Column]:
    """Financial-institution block of a header party: 29 columns."""
    fi = at(party, "FIId.FinInstnId")
    branch = at(party, "FIId.BrnchId")
    branch_address = {k: v for k, v in ADDRESS_BLOCK.items() if k not in ("department", "sub_department")}
    return (
        [
            at(fi, "BICFI").alias(f"{prefix}_fi_bic"),
            at(fi, "ClrSysMmbId.ClrSysId.Cd").alias(f"{prefix}_fi_clearing_system_code"),
            at(fi, "ClrSysMmbId.ClrSysId.Prtry").alias(f"{prefix}_fi_clearing_system_proprietary"),
            at(fi, "ClrSysMmbId.MmbId").alias(f"{prefix}_fi_clearing_member_id"),
            at(fi, "Nm").alias(f"{prefix}_fi_name"),
        ]
        + [at(fi, f"PstlAdr.{p}").alias(f"{prefix}_fi_{n}") for n, p in ADDRESS_BLOCK.items()]
        + [
            at(fi, "Othr.Id").alias(f"{prefix}_fi_other_id"),
            at(fi, "Othr.SchmeNm.Cd").alias(f"{prefix}_fi_other_scheme_code"),
            at(fi, "Othr.SchmeNm.Prtry").alias(f"{prefix}_fi_other_scheme_proprietary"),
            at(fi, "Othr.Issr").alias(f"{prefix}_fi_other_issuer"),
            at(branch, "Id").alias(f"{prefix}_fi_branch_id"),
            at(branch, "Nm").alias(f"{prefix}_fi_branch_name"),
        ]
        + [at(branch, f"PstlAdr.{p}").alias(f"{prefix}_fi_branch_{n}") for n, p in branch_address.items()]
    )


def header_core(h: Column, prefix: str) -> list[Column]:
    """The nine business header fields, prefixed for the related header."""
    p = prefix
    return [
        at(h, "CharSet").alias(f"{p}header_char_set" if not p else f"{p}char_set"),
        at(h, "BizMsgIdr").alias(f"{p}biz_msg_id"),
        at(h, "MsgDefIdr").alias(f"{p}message_def_id"),
        at(h, "BizSvc").alias(f"{p}business_service"),
        utc_timestamp(at(h, "CreDt")).alias(f"{p}header_creation_ts"),
        at(h, "CpyDplct").alias(f"{p}copy_duplicate_indicator"),
        F.trim(at(h, "PssblDplct")).try_cast("boolean").alias(f"{p}possible_duplicate"),
        at(h, "Prty").alias(f"{p}priority"),
        at(h, "Sgntr").alias(f"{p}signature_xml"),
    ]


def parties(h: Column, prefix: str = "") -> list[Column]:
    return organisation(at(h, "Fr"), f"{prefix}sender") + organisation(at(h, "To"), f"{prefix}recipient")


def institutions(h: Column, prefix: str = "") -> list[Column]:
    return institution(at(h, "Fr"), f"{prefix}sender") + institution(at(h, "To"), f"{prefix}recipient")


def party_blocks_in_table_order(h: Column, prefix: str = "") -> list[Column]:
    """Sender organisation and institution, then recipient organisation and institution."""
    return (
        organisation(at(h, "Fr"), f"{prefix}sender")
        + institution(at(h, "Fr"), f"{prefix}sender")
        + organisation(at(h, "To"), f"{prefix}recipient")
        + institution(at(h, "To"), f"{prefix}recipient")
    )


def related(h: Column) -> list[Column]:
    rel = at(h, "Rltd")
    return header_core(rel, "related_") + party_blocks_in_table_order(rel, "related_")

"""Layout of an EMIR trade state report row (``Stat``) and of an EMIR envelope."""

from __future__ import annotations

from .types import AMOUNT, AMT, BOOL, DATE, INT, MONEY, RATE, STR, TS, A, S, text_block

ROW_TAG = "Stat"

# Organisation identified by LEI or by another id with name and domicile.
ORG = S(LEI=STR, Othr=S(Id=S(Id=STR, SchmeNm=STR, Issr=STR), Nm=STR, Dmcl=STR))

# Counterparty nature: financial, non-financial, central counterparty or other.
NATURE = S(
    FI=S(Sctr=A(S(Cd=STR)), ClrThrshld=BOOL),
    NFI=S(Sctr=A(S(Id=STR)), ClrThrshld=BOOL, DrctlyLkdActvty=BOOL),
    CntrlCntrPty=STR,
    Othr=STR,
)

TERM = S(Unit=STR, Val=INT)
FREQUENCY = S(Term=TERM, Prtry=STR)
PAYER = S(Lgl=S(LEI=STR), Ntrl=S(Id=S(Id=STR)))

RATE_LEG = S(
    Fxd=S(Rate=S(Rate=RATE), DayCnt=S(Cd=STR, Nrrtv=STR), PmtFrqcy=FREQUENCY),
    Fltg=S(
        Id=STR,
        Nm=STR,
        Rate=S(Cd=STR, Prtry=STR),
        RefPrd=TERM,
        Sprd=S(MntryVal=MONEY, Pctg=RATE, BsisPtSprd=RATE),
        DayCnt=S(Cd=STR),
        PmtFrqcy=FREQUENCY,
        RstFrqcy=S(Term=TERM),
    ),
)


def _period(**more):
    return S(UadjstdFctvDt=DATE, UadjstdEndDt=DATE, **more)


PRICE_PERIOD = _period(Pric=S(MntryVal=MONEY, Pctg=RATE))
AMOUNT_LEG = S(Amt=MONEY, SchdlPrd=A(_period(Amt=S(Amt=AMT))))
SECOND_AMOUNT_LEG = S(Amt=MONEY, Ccy=STR, SchdlPrd=A(_period(Amt=S(Amt=AMT))))
QUANTITY_LEG = S(TtlQty=AMOUNT, Dtls=S(SchdlPrd=A(_period(Qty=AMOUNT))))
TX_ID = S(UnqTxIdr=STR, Prtry=S(Id=STR), NotAvlbl=STR)

# Commodity classification families. Each family named here holds child
# products with a base and a sub product; the starred children also carry an
# additional sub product.  These names are the message's own element names.
COMMODITY_FAMILIES = {
    "Agrcltrl": "GrnOilSeed* Soft* Ptt OlvOil* Dairy Frstry Sfd LiveStock Grn* Othr",
    "Nrgy": "Elctrcty* NtrlGas* Oil* Coal IntrNrgy RnwblNrgy LghtEnd Dstllts Othr",
    "Envttl": "Emssns* Wthr CrbnRltd Othr",
    "Frtlzr": "Ammn DmmnmPhspht Ptsh Slphr Urea UreaAndAmmnmNtrt Othr",
    "Frght": "Dry* Wet* CntnrShip Othr",
    "IndstrlPdct": "Cnstrctn Manfctg",
    "Metl": "NonPrcs* Prcs*",
    "Ppr": "CntnrBrd Nwsprnt Pulp RcvrdPpr Othr",
    "Plprpln": "Plstc Othr",
}
# Families that hold a base product directly, without child products.
COMMODITY_DIRECT = "Indx Infltn MultiCmmdtyExtc OffclEcnmcSttstcs Othr OthrC10"


def commodity_leaves() -> list[tuple[tuple[str, ...], bool]]:
    """(path under Cmmdty, has additional sub product) for every product leaf."""
    leaves = []
    for family, children in COMMODITY_FAMILIES.items():
        for child in children.split():
            leaves.append(((family, child.rstrip("*")), child.endswith("*")))
    for family in COMMODITY_DIRECT.split():
        leaves.append(((family,), False))
    return leaves


def _commodity() -> S:
    families = {}
    for family, children in COMMODITY_FAMILIES.items():
        kids = {}
        for child in children.split():
            extra = {"AddtlSubPdct": STR} if child.endswith("*") else {}
            kids[child.rstrip("*")] = S(BasePdct=STR, SubPdct=STR, **extra)
        families[family] = S(**kids)
    for family in COMMODITY_DIRECT.split():
        families[family] = S(BasePdct=STR)
    return S(**families)


COMMODITY = _commodity()

ROW = S(
    CtrPtySpcfcData=S(
        CtrPty=S(
            RptgCtrPty=S(
                Id=S(Lgl=S(Id=ORG)),
                Ntr=NATURE,
                TradgCpcty=STR,
                DrctnOrSd=S(
                    Drctn=S(DrctnOfTheFrstLeg=STR, DrctnOfTheScndLeg=STR),
                    CtrPtySd=STR,
                ),
            ),
            OthrCtrPty=S(
                IdTp=S(
                    Lgl=S(Id=S(LEI=STR), Ctry=STR),
                    Ntrl=S(Id=S(Id=S(Id=STR)), Ctry=STR),
                ),
                Ntr=NATURE,
                RptgOblgtn=BOOL,
            ),
            Brkr=ORG,
            SubmitgAgt=ORG,
            ClrMmb=S(Lgl=S(Id=ORG)),
            NttyRspnsblForRpt=ORG,
            Bnfcry=A(S(Lgl=S(Id=ORG), Ntrl=S(Id=S(Id=S(Id=STR))))),
        ),
        Valtn=S(CtrctVal=MONEY, Dlta=RATE, TmStmp=TS, Tp=STR),
        RptgTmStmp=TS,
    ),
    CmonTradData=S(
        CtrctData=S(
            CtrctTp=STR,
            AsstClss=STR,
            PdctClssfctn=STR,
            PdctId=S(ISIN=STR, UnqPdctIdr=S(Id=STR), AltrntvInstrmId=STR),
            UndrlygInstrm=S(
                ISIN=STR,
                AltrntvInstrmId=STR,
                UnqPdctIdr=S(Id=STR),
                Indx=S(ISIN=STR, Nm=STR, Indx=STR),
                IdNotAvlbl=STR,
                Bskt=S(
                    Strr=STR,
                    Id=STR,
                    Cnsttnts=A(S(InstrmId=S(ISIN=STR, AltrntvInstrmId=STR))),
                ),
            ),
            SttlmCcy=S(Ccy=STR),
            SttlmCcyScndLeg=S(Ccy=STR),
            DerivBasedOnCrptAsst=BOOL,
        ),
        TxData=S(
            TxId=S(UnqTxIdr=STR, Prtry=S(Id=STR)),
            PrrTxId=TX_ID,
            SbsqntTxId=TX_ID,
            RptTrckgNb=STR,
            PltfmIdr=STR,
            ExctnTmStmp=TS,
            FctvDt=DATE,
            XprtnDt=DATE,
            EarlyTermntnDt=DATE,
            SttlmDt=A(DATE),
            DlvryTp=STR,
            CollPrtflCd=S(Prtfl=S(Cd=STR, NoPrtfl=STR)),
            MstrAgrmt=S(Tp=S(Tp=STR, Prtry=STR), Vrsn=STR, OthrMstrAgrmtDtls=STR),
            TxPric=S(
                Pric=S(
                    MntryVal=MONEY,
                    Unit=AMOUNT,
                    Pctg=RATE,
                    Yld=RATE,
                    PdgPric=STR,
                    Othr=S(Val=AMOUNT, Tp=STR),
                ),
                PricMltplr=AMOUNT,
                SchdlPrd=A(PRICE_PERIOD),
            ),
            NtnlAmt=S(FrstLeg=AMOUNT_LEG, ScndLeg=SECOND_AMOUNT_LEG),
            NtnlQty=S(FrstLeg=QUANTITY_LEG, ScndLeg=QUANTITY_LEG),
            Qty=S(Unit=AMOUNT, NmnlVal=AMT, MntryVal=AMT),
            TradClr=S(
                ClrOblgtn=STR,
                ClrSts=S(Clrd=S(Dtls=S(CCP=ORG, ClrDtTm=TS)), NonClrd=S(Rsn=STR)),
                IntraGrp=BOOL,
            ),
            IntrstRate=S(FrstLeg=RATE_LEG, ScndLeg=RATE_LEG),
            Ccy=S(
                DlvrblCrossCcy=STR,
                XchgRate=RATE,
                FwdXchgRate=RATE,
                XchgRateBsis=S(CcyPair=S(BaseCcy=STR, QtdCcy=STR), Prtry=STR),
            ),
            Cmprssn=BOOL,
            PstTradRskRdctnFlg=BOOL,
            PstTradRskRdctnEvt=S(Tchnq=STR, SvcPrvdr=S(LEI=STR)),
            DerivEvt=S(
                Tp=STR,
                Id=S(PstTradRskRdctnIdr=S(Strr=STR, Id=STR)),
                TmStmp=S(Dt=DATE),
            ),
            TradConf=S(Confd=S(Tp=STR, TmStmp=TS), NonConfd=S(Tp=STR)),
            Optn=S(
                Tp=STR,
                ExrcStyle=STR,
                StrkPric=S(MntryVal=MONEY, Unit=AMOUNT, Pctg=RATE, Yld=RATE),
                StrkPricSchdl=A(PRICE_PERIOD),
                PrmAmt=AMT,
                PrmPmtDt=DATE,
                MtrtyDtOfUndrlyg=DATE,
            ),
            Cdt=S(
                Snrty=STR,
                RefPty=S(LEI=STR, Ctry=STR, CtrySubDvsn=STR),
                PmtFrqcy=STR,
                ClctnBsis=STR,
                Srs=AMOUNT,
                Vrsn=AMOUNT,
                IndxFctr=RATE,
                Trch=S(Trnchd=S(AttchmntPt=RATE, DtchmntPt=RATE), Utrnchd=STR),
            ),
            Packg=S(CmplxTradId=STR, Pric=text_block(), Sprd=text_block()),
            OthrPmt=A(
                S(
                    PmtTp=S(Tp=STR),
                    PmtAmt=MONEY,
                    PmtDt=DATE,
                    PmtPyer=PAYER,
                    PmtRcvr=PAYER,
                )
            ),
            Cmmdty=COMMODITY,
            NrgySpcfcAttrbts=S(
                IntrCnnctnPt=STR,
                LdTp=STR,
                DlvryPtOrZone=A(STR),
                DlvryAttr=A(STR),
            ),
        ),
        CtrctMod=S(ActnTp=STR, Lvl=STR),
    ),
    TechAttrbts=S(RcncltnFlg=STR),
)

# Envelope. Every leaf is read as text so that one bad value spoils only its
# own column; typed columns are derived with try_* conversions.
ENVELOPE_PARTY = S(OrgId=S(Id=S(OrgId=S(Othr=S(Id=STR, SchmeNm=S(Cd=STR, Prtry=STR))))))
ENVELOPE_BAH = S(
    CharSet=STR,
    Fr=ENVELOPE_PARTY,
    To=ENVELOPE_PARTY,
    BizMsgIdr=STR,
    MsgDefIdr=STR,
    BizSvc=STR,
    CreDt=STR,
)
ENVELOPE = S(
    Hdr=S(AppHdr=S(**{f.name: f for f in ENVELOPE_BAH.fields}, Rltd=ENVELOPE_BAH)),
    Pyld=S(
        Document=S(
            DerivsTradStatRpt=S(
                RptHdr=S(NbRcrds=STR),
                TradData=S(DataSetActn=STR),
            )
        )
    ),
)

"""Layout of a MiFIR transaction report row (``Tx``) and of a MiFIR envelope."""

from __future__ import annotations

from .types import AMOUNT, AMT, BOOL, DATE, INT, MONEY, RATE, STR, TS, A, S, text_block

ROW_TAG = "Tx"

SCHEME = S(Cd=STR, Prtry=STR)
PERSON = S(FrstNm=STR, Nm=STR, BirthDt=DATE, Othr=S(Id=STR, SchmeNm=SCHEME))
SIDE = S(
    AcctOwnr=A(S(Id=S(LEI=STR, MIC=STR, Prsn=PERSON, Intl=STR), CtryOfBrnch=STR)),
    DcsnMakr=A(S(LEI=STR, Prsn=PERSON)),
)
INDEX = S(ISIN=STR, Nm=S(RefRate=S(Indx=STR, Nm=STR), Term=S(Unit=STR, Val=INT)))
UNDERLYING = S(Sngl=S(ISIN=STR, Indx=INDEX), Bskt=S(ISIN=A(STR), Indx=A(INDEX)))
ACTOR = S(CtryOfBrnch=STR, Othr=S(Id=STR, SchmeNm=SCHEME))

ROW = S(
    Cxl=S(TxId=STR, ExctgPty=STR, SubmitgPty=STR),
    New=S(
        TxId=STR,
        ExctgPty=STR,
        InvstmtPtyInd=BOOL,
        SubmitgPty=STR,
        Buyr=SIDE,
        Sellr=SIDE,
        OrdrTrnsmssn=S(TrnsmssnInd=BOOL, TrnsmttgBuyr=STR, TrnsmttgSellr=STR),
        Tx=S(
            TradDt=TS,
            TradgCpcty=STR,
            Qty=S(Unit=AMOUNT, NmnlVal=AMT, MntryVal=AMT),
            DerivNtnlChng=STR,
            Pric=S(
                Pric=S(MntryVal=MONEY, Pctg=RATE, Yld=RATE, BsisPts=RATE),
                NoPric=S(Pdg=STR, Ccy=STR),
            ),
            NetAmt=AMOUNT,
            TradVn=STR,
            CtryOfBrnch=STR,
            UpFrntPmt=MONEY,
            TradPlcMtchgId=STR,
            CmplxTradCmpntId=STR,
        ),
        FinInstrm=S(
            Id=STR,
            Othr=S(
                FinInstrmGnlAttrbts=S(Id=STR, FullNm=STR, ClssfctnTp=STR, NtnlCcy=STR),
                DerivInstrmAttrbts=S(
                    XpryDt=DATE,
                    PricMltplr=AMOUNT,
                    OptnTp=STR,
                    OptnExrcStyle=STR,
                    DlvryTp=STR,
                    UndrlygInstrm=S(
                        Swp=S(SwpIn=UNDERLYING, SwpOut=UNDERLYING),
                        Othr=UNDERLYING,
                    ),
                    StrkPric=S(Pric=S(MntryVal=MONEY, Pctg=RATE, Yld=RATE)),
                    AsstClssSpcfcAttrbts=S(
                        Intrst=S(OthrNtnlCcy=STR),
                        FX=S(OthrNtnlCcy=STR),
                    ),
                ),
            ),
        ),
        InvstmtDcsnPrsn=S(Prsn=ACTOR, Algo=STR),
        ExctgPrsn=S(Prsn=ACTOR, Algo=STR, Clnt=STR),
        AddtlAttrbts=S(
            WvrInd=A(STR),
            ShrtSellgInd=STR,
            OTCPstTradInd=A(STR),
            RskRdcgTx=BOOL,
            SctiesFincgTxInd=BOOL,
        ),
    ),
)

# Envelope; leaves are text, typed later with try_* conversions.
ADDRESS = S(
    AdrTp=STR,
    Dept=STR,
    SubDept=STR,
    StrtNm=STR,
    BldgNb=STR,
    PstCd=STR,
    TwnNm=STR,
    CtrySubDvsn=STR,
    Ctry=STR,
    AdrLine=A(STR),
)
OTHER_ID = S(Id=STR, SchmeNm=SCHEME, Issr=STR)
PARTY = S(
    OrgId=S(
        Nm=STR,
        PstlAdr=ADDRESS,
        CtryOfRes=STR,
        CtctDtls=S(
            NmPrfx=STR,
            Nm=STR,
            PhneNb=STR,
            MobNb=STR,
            FaxNb=STR,
            EmailAdr=STR,
            Othr=text_block(),
        ),
        Id=S(
            OrgId=S(AnyBIC=STR, Othr=A(OTHER_ID)),
            PrvtId=S(
                DtAndPlcOfBirth=S(
                    BirthDt=STR,
                    PrvcOfBirth=STR,
                    CityOfBirth=STR,
                    CtryOfBirth=STR,
                ),
                Othr=A(OTHER_ID),
            ),
        ),
    ),
    FIId=S(
        FinInstnId=S(
            BICFI=STR,
            ClrSysMmbId=S(ClrSysId=SCHEME, MmbId=STR),
            Nm=STR,
            PstlAdr=ADDRESS,
            Othr=OTHER_ID,
        ),
        BrnchId=S(Id=STR, Nm=STR, PstlAdr=ADDRESS),
    ),
)
ENVELOPE_BAH = S(
    CharSet=STR,
    Fr=PARTY,
    To=PARTY,
    BizMsgIdr=STR,
    MsgDefIdr=STR,
    BizSvc=STR,
    CreDt=STR,
    CpyDplct=STR,
    PssblDplct=STR,
    Prty=STR,
    Sgntr=text_block(),
)
ENVELOPE = S(
    UVHeader=S(
        UVHeader=S(
            InternalClientId=STR,
            DataCategory=STR,
            SubmittingEntityID=STR,
            FileID=STR,
        )
    ),
    BizAppHeader=S(AppHdr=S(**{f.name: f for f in ENVELOPE_BAH.fields}, Rltd=ENVELOPE_BAH)),
)

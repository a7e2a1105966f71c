"""Brute-force record_attendance in plain Python for cross-checking."""
import math, datetime as dt
import pandas as pd
import pyarrow.parquet as pq

SITE=(28.532057998123193, 77.26398598135316)
def hav(lat,lng):
    la1,lo1=lat,lng; la2,lo2=SITE
    dlat=math.radians(la2-la1); dlng=math.radians(lo2-lo1)
    a=math.sin(dlat/2)**2+math.cos(math.radians(la1))*math.cos(math.radians(la2))*math.sin(dlng/2)**2
    a=min(a,1.0)
    return 6371*2*math.atan2(math.sqrt(a),math.sqrt(1-a))

def tod(s):
    try:
        h,m,sec=(int(x) for x in s.split(':')); return h*3600+m*60+sec
    except Exception:
        return 18*3600

def record(d):
    P=pq.read_table(f'{d}/punches.parquet').to_pandas().drop_duplicates('id')
    E=pq.read_table(f'{d}/employees.parquet').to_pandas()
    A=pq.read_table(f'{d}/attendance.parquet').to_pandas()
    H=set(pq.read_table(f'{d}/holidays.parquet').to_pandas().holiday_date.dropna())
    return record_frames(P, E, A, H)


def incremental(d):
    """Daily arrival batches, each judged against stored rows plus earlier batches' accepted rows."""
    P=pq.read_table(f'{d}/punches.parquet').to_pandas().drop_duplicates('id')
    E=pq.read_table(f'{d}/employees.parquet').to_pandas()
    A=pq.read_table(f'{d}/attendance.parquet').to_pandas()[['id','employee_id','ts','action']]
    H=set(pq.read_table(f'{d}/holidays.parquet').to_pandas().holiday_date.dropna())
    P['_day']=P.received_at.dt.date
    out=[]
    for day in sorted(P._day.unique()):
        acc,_=record_frames(P[P._day==day].drop(columns='_day'), E, A, H)
        out.append(acc)
        A=pd.concat([A, acc[['id','employee_id','ts','action']]], ignore_index=True)
    return pd.concat(out, ignore_index=True)


def record_frames(P, E, A, H):
    emp={r.id:r.end_time for r in E.itertuples() if r.role=='employee'}
    st={}
    for eid,g in A[A.employee_id.notna()].sort_values(['ts','id'],na_position='first').groupby('employee_id'):
        last=g.iloc[-1].action; ins=g[g.action=='in']
        st[eid]=(last, ins.ts.max() if len(ins) else None)
    acc=[]; rej=[]
    P=P.sort_values(['ts','id'])
    for eid,g in P.groupby(P.employee_id.fillna(-10**18)):
        state,last_in=st.get(eid,(None,None))
        for r in g.itertuples():
            dist=None
            loc = r.latitude is not None and r.longitude is not None and not pd.isna(r.latitude) and not pd.isna(r.longitude) and r.latitude!=0 and r.longitude!=0
            if loc: dist=hav(r.latitude,r.longitude)
            if pd.isna(r.employee_id) or r.employee_id not in emp: rej.append((r.id,'not_employee',dist)); continue
            if r.action not in ('in','out'): rej.append((r.id,'invalid_action',dist)); continue
            if not loc: rej.append((r.id,'no_location',dist)); continue
            if dist>0.04: rej.append((r.id,'outside_geofence',dist)); continue
            if r.action=='in':
                if state=='in': rej.append((r.id,'already_clocked_in',dist)); continue
                state='in'; last_in=r.ts
                ot=hol=0
            else:
                if state is None or state in ('out',''): rej.append((r.id,'not_clocked_in',dist)); continue
                state='out'
                ot=hol=0
                ts=r.ts
                sunday = ts.weekday()==6
                isho = sunday or ts.date() in H
                if last_in is not None:
                    S=abs(int((ts-last_in).total_seconds()))%86400
                    E_=dt.datetime.combine(last_in.date(),dt.time())+dt.timedelta(seconds=tod(emp[r.employee_id]) if emp[r.employee_id] else 18*3600)
                    if isho: hol=S
                    elif ts<=E_: ot=0
                    else: ot=max(0,S-abs(int((E_-last_in).total_seconds()))%86400)
                ot=(ot+18)//36; hol=(hol+18)//36
            ts=r.ts; sunday=ts.weekday()==6; isho=sunday or ts.date() in H
            acc.append((r.id,int(r.employee_id),ts,r.action,ot,hol,isho,sunday))
    return pd.DataFrame(acc,columns=['id','employee_id','ts','action','ot','hol','is_holiday','is_sunday']), pd.DataFrame(rej,columns=['id','reason','distance_km'])

def stream(d):
    P=pq.read_table(f'{d}/punches.parquet').to_pandas().drop_duplicates('id')
    E=pq.read_table(f'{d}/employees.parquet').to_pandas()
    A=pq.read_table(f'{d}/attendance.parquet').to_pandas()
    H=set(pq.read_table(f'{d}/holidays.parquet').to_pandas().holiday_date.dropna())
    emp={r.id:r.end_time for r in E.itertuples() if r.role=='employee'}
    st={}
    for eid,g in A[A.employee_id.notna()].sort_values(['ts','id'],na_position='first').groupby('employee_id'):
        last=g.iloc[-1]; ins=g[g.action=='in']
        st[eid]=(last.action, last.ts, ins.ts.max() if len(ins) else None)
    acc=[]; rej=[]
    P=P.sort_values(['id'])
    for eid,g in P.groupby(P.employee_id.fillna(-10**18)):
        state,mts,last_in=st.get(eid,(None,None,None))
        if mts is not None and pd.isna(mts): mts=None
        for r in g.itertuples():
            loc = not pd.isna(r.latitude) and not pd.isna(r.longitude) and r.latitude!=0 and r.longitude!=0
            dist=hav(r.latitude,r.longitude) if loc else None
            if pd.isna(r.employee_id) or r.employee_id not in emp: rej.append((r.id,'not_employee')); continue
            if r.action not in ('in','out'): rej.append((r.id,'invalid_action')); continue
            if not loc: rej.append((r.id,'no_location')); continue
            if dist>0.04: rej.append((r.id,'outside_geofence')); continue
            if mts is not None and r.ts<mts: rej.append((r.id,'late')); continue
            mts=r.ts
            ts=r.ts; sunday=ts.weekday()==6; isho=sunday or ts.date() in H
            ot=hol=0
            if r.action=='in':
                if state=='in': rej.append((r.id,'already_clocked_in')); continue
                state='in'; last_in=ts
            else:
                if state is None or state in ('out',''): rej.append((r.id,'not_clocked_in')); continue
                state='out'
                if last_in is not None and not pd.isna(last_in):
                    S=abs(int((ts-last_in).total_seconds()))%86400
                    E_=dt.datetime.combine(last_in.date(),dt.time())+dt.timedelta(seconds=tod(emp[r.employee_id]) if emp[r.employee_id] else 18*3600)
                    if isho: hol=S
                    elif ts<=E_: ot=0
                    else: ot=max(0,S-abs(int((E_-last_in).total_seconds()))%86400)
                ot=(ot+18)//36; hol=(hol+18)//36
            acc.append((r.id,int(r.employee_id),ts,r.action,ot,hol,isho,sunday))
    return pd.DataFrame(acc,columns=['id','employee_id','ts','action','ot','hol','is_holiday','is_sunday']), pd.DataFrame(rej,columns=['id','reason'])

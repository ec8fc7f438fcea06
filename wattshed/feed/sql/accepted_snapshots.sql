-- uses: checked_snapshots
select * from checked_snapshots where accepted

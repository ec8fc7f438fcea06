-- uses: checked_stations
select * from checked_stations where accepted

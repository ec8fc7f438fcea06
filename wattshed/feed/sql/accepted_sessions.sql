-- uses: checked_sessions
select * from checked_sessions where accepted

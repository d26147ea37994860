-- uses: export_wide_fact
SELECT * EXCLUDE (age, club_member_status, fashion_news_frequency) FROM export_wide_fact

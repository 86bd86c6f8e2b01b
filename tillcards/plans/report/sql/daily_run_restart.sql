-- uses: published_card_history, published_cards, messages
SELECT report_date, card_key, phone, url,
       card_key IN (SELECT card_key FROM published_cards) AS still_published
FROM published_card_history
JOIN messages USING (card_key)
WHERE report_date IN (DATE '2024-03-14', DATE '2024-03-15')

-- uses: published_cards, recipient_directory
SELECT DATE '2024-03-15' AS report_date, card_key, phone, cards.kind, store,
       amount, amount_mtd, daytargetmultiplier_mtd, otctarget_mtd
FROM published_cards AS cards
JOIN recipient_directory USING (card_key)

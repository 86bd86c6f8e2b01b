-- uses: published_cards
SELECT card_key, kind, store, contains(card_key, '/') OR contains(card_key, chr(0))
                              OR strlen(card_key) > 250 AS renamed,
       if(renamed, sha256(card_key) || '.htm', card_key || '.html') AS filename
FROM published_cards

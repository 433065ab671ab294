-- uses: line_outcomes
SELECT file_name, line_no, raw, reason FROM line_outcomes WHERE reason != 'header'

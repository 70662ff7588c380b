SELECT line_no, line
FROM gff_lines
WHERE if(starts_with(line, '##sequence-region'), contains(line, 'chr1'), starts_with(line, '#') OR starts_with(line, 'chr1' || chr(9)))
